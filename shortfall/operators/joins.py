"""Join helpers for large and skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shortfall.storage import write_out

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

_MATCHES_PER_BLOCK = 16
_BLOCKS_PER_TASK = 8
_CROWDED_KEYS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``; for a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(settings: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the estimated size of ``settings`` is within the limit.

    A larger side, or one of unknown size, uses a shuffle join; adaptive query execution (AQE)
    may still broadcast it based on runtime statistics.
    """
    is_small = estimated_bytes(settings) <= BROADCAST_LIMIT_BYTES
    return settings.hint("broadcast") if is_small else settings


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a low-cardinality aggregate, such as one row per site, and broadcast it if small.

    Shuffling on so few keys would concentrate most of the other side in a few tasks.
    """
    return broadcast_if_small(write_out(rows))


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` in a way that lets AQE split the hot keys of ``rows``.

    Spark splits a hot key only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregate on the same keys, before or after the join,
    silently breaks one of these conditions. Using a hash of the keys as a temporary extra join key
    gives the join its own partitioning. As the leading key it also makes the sort cheap.
    """
    key_hash = F.expr(f"hash({', '.join(keys)})")
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left ``skew_join`` tuned for a very large number of narrow ``rows``.

    Hashes do not compress, so the hash appears only in the join condition and is not shuffled.
    """
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        f"hash({', '.join(right_aliases)}) = hash({', '.join(right_aliases.values())})",
        *[f"{key} = {alias}" for key, alias in right_aliases.items()],
    ]
    renamed = lookup.withColumnsRenamed(right_aliases)
    return rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *right_aliases.values()
    )


def join_within_groups(
    rows: DataFrame,
    lookup: DataFrame,
    groups: Sequence[str],
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Equi-join on ``groups`` and ``keys``, but partition by ``groups`` only.

    Spark partitions by every equality predicate, so ``keys`` use range predicates instead. Each row
    is compared with its whole group in ``lookup``, which should be small. ``rows`` are not sorted.
    """
    right_aliases = {name: f"_their_{name}" for name in (*groups, *keys)}
    conditions = [
        *[f"{name} = {right_aliases[name]}" for name in groups],
        *[
            f"{name} >= {right_aliases[name]} AND {name} <= {right_aliases[name]}"
            for name in keys
        ],
    ]
    renamed = lookup.withColumnsRenamed(right_aliases).hint("shuffle_hash")
    return rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *right_aliases.values()
    )


def with_month(rows: DataFrame) -> DataFrame:
    """Add the snapshot date's ``_month``, a shuffle key that keeps consecutive days together.

    The columns that change daily (the quantities and the date) are moved to the front. The rest
    of each row is then one contiguous repeat of the previous row, which compresses best.
    """
    quantity_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    columns = dict.fromkeys([*quantity_columns, "snapshot_date", *rows.columns])
    return rows.select(*columns).withColumn(
        "_month", F.expr("trunc(snapshot_date, 'month')")
    )


def monthly_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``skew_join`` on ``keys`` that include the snapshot date, but shuffle by month.

    Adjacent rows that differ only by day stay adjacent, so the shuffle data compresses well.
    """
    groups = ["_month" if key == "snapshot_date" else key for key in keys]
    joined = join_within_groups(
        with_month(rows), with_month(lookup), groups, ["snapshot_date"], how
    )
    return joined.drop("_month")


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``others``. Either side may have hot keys."""
    return skew_join(rows, others.selectExpr(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``others``. Either side may have hot keys."""
    return skew_join(rows, others.selectExpr(*keys).distinct(), keys, "left_anti")


def crowded_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect the hot keys of ``df``, each with the number of blocks to salt it into.

    Only the 10,000 most frequent keys are returned, which bounds the data collected and broadcast.
    Any other key accounts for less than 1/10,000 of the rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = f"int(least(ceil(count / {_MATCHES_PER_BLOCK}), {_BLOCKS_PER_TASK * num_partitions}))"
    return (
        df.groupBy(*keys)
        .count()
        .where(f"count > {_MATCHES_PER_BLOCK}")
        .orderBy(F.desc("count"))
        .limit(_CROWDED_KEYS)
        .selectExpr(*keys, f"{num_blocks} AS _blocks")
        .collect()
    )


def filter_hot_key_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-filter ``rows`` for ``crowded_keys`` by counting key hashes only.

    Hash collisions can cause false positives, which the exact count then removes.
    """
    key_hash = f"hash({', '.join(keys)})"
    hot_hashes = crowded_keys(rows.selectExpr(f"{key_hash} AS key_hash"), ["key_hash"])
    in_list = ", ".join(str(row.key_hash) for row in hot_hashes)
    return rows.where(f"{key_hash} IN ({in_list})" if hot_hashes else "false")


def many_to_many_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: list[Row] | None = None,
    join_fn: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Perform a salted inner or left join on keys that may have many rows on both sides.

    AQE detects skew from a join's input size, so it misses a few thousand rows that produce
    millions of pairs. For each hot key, the rows of ``right``, which should be distinct, are salted
    into blocks for different tasks, and ``rows`` are replicated to every block. Other keys are not
    salted. ``hot_keys`` is ``crowded_keys`` of ``right``, or of the subset that can be skewed.
    """
    keys = list(keys)
    hot_keys = crowded_keys(right, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return join_fn(rows, right, keys, how)
    schema = right.selectExpr(*keys, "1 AS _blocks").schema
    block_counts = F.broadcast(right.sparkSession.createDataFrame(hot_keys, schema))
    replicated_left = rows.join(block_counts, keys, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _block"
    )
    salt_expr = f"pmod(hash({', '.join(right.columns)}), coalesce(_blocks, 1))"
    salted_right = right.join(block_counts, keys, "left").selectExpr(
        *right.columns, f"{salt_expr} AS _block", "true AS _met"
    )
    # A hot key always has matches, so drop the unmatched rows produced by its empty blocks.
    return (
        join_fn(replicated_left, salted_right, [*keys, "_block"], how)
        .where("_met OR _blocks IS NULL")
        .drop("_blocks", "_block", "_met")
    )


def filter_to_range(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``column`` in ``others``, enabling data skipping."""
    min_value, max_value = others.agg(F.min(column), F.max(column)).first()
    return rows.where(F.col(column).between(F.lit(min_value), F.lit(max_value)))
