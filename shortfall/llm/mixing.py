"""Mix sources to target weights by systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals whose lengths are their expected copy
counts. After applying one random offset, a document is emitted once per integer in its interval, so
its copy count is the expected value rounded up or down. Documents are ordered by size, which keeps
each source's sampled size within one document of its target.

The cumulative sums are range-partitioned, so neither a huge source nor a large number of sources
ends up in a single task, and only scalar totals are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.columns import unique_column_name, with_struct_fields, extract_words
from shortfall.operators.joins import broadcast_if_small, skew_join
from shortfall.operators.ordered import with_preceding_totals
from shortfall.storage import write_out

# Decimal sums are exact, so results do not depend on range partition boundaries.
_COPIES_TYPE = "decimal(18,12)"
_OFFSET_STEPS = 10**9


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = write_out(docs.select("source").distinct())
    ranked = with_preceding_totals(
        sources, [], [F.col("source").asc_nulls_last()], {"rank": "1"}
    )
    weight = F.lit([float(value) for value in cycle])[F.col("rank") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``size``, ``source_size``, ``target`` and ``copies`` columns.

    A budget of ``fraction`` times the total size is allocated to sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed by weight. ``size`` defaults to the word count of the full text; a null size or
    text counts as 0.

    Null is treated as a regular source. Sources with no positive weight or zero size get no copies.
    Duplicate rows are sampled separately and ids may be null. Ties in size are broken by a hash of
    the id, so the same rows and ``seed`` give the same mix regardless of partitioning; only rows
    with the same source, size and id may swap copy counts.
    """
    sampling_plan = _build_sampling_plan(
        docs, weights, size, fraction, max_copies, seed
    )
    temp_name = unique_column_name(docs, "plan")
    return with_struct_fields(
        sampling_plan.select("doc.*", F.col("plan").alias(temp_name)), F.col(temp_name)
    ).drop(temp_name)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs`` unchanged, once per copy assigned by ``with_copies``."""
    sampling_plan = _build_sampling_plan(
        docs, weights, size, fraction, max_copies, seed
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("plan.copies").cast("int"))
    )
    return sampling_plan.select("doc", exploded_copies).select("doc.*")


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    fraction: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Return ``doc`` and ``plan`` structs per row. Texts are kept out of the cumulative sums."""
    size = F.size(extract_words("text")) if size is None else size
    rows = write_out(
        docs.select(
            F.struct("*").alias("doc"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    doc_sizes = rows.select(
        "row", "size", "doc.doc_id", _null_safe_source_key(F.col("doc.source"))
    )
    targets = write_out(
        _compute_source_targets(doc_sizes, weights, fraction, max_copies)
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    intervals = with_preceding_totals(
        skew_join(doc_sizes, broadcast_if_small(targets), ["origin"]).withColumn(
            "expected", expected_copies
        ),
        ["origin"],
        [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("row")],
        {"before": "expected"},
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), _OFFSET_STEPS) / _OFFSET_STEPS
    start = F.col("before") + offset.cast(_COPIES_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    plan = F.struct("size", "source_size", "target", copies.alias("copies"))
    return rows.select("row", "doc").join(
        intervals.select("row", plan.alias("plan")), "row"
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and allocate its ``target`` by water-filling.

    Targets are ``min(cap, level * weight)`` for a shared level. Sources reach their caps in order
    of ``cap / weight``. Each source gives a candidate level by assuming all earlier sources are
    capped. No candidate exceeds the true level and one equals it, so the level is their maximum.
    """
    source_weights = weights.groupBy(_null_safe_source_key(F.col("source"))).agg(
        F.sum("weight").alias("weight")
    )
    sources = write_out(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_copies)
    )
    has_weight = F.col("weight") > 0
    total_size, total_cap = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, F.col("cap")))
    ).first()
    cap_ratio_desc = [(F.col("cap") / F.col("weight")).desc(), F.col("origin")]
    running_totals = with_preceding_totals(
        sources.where(has_weight),
        [],
        cap_ratio_desc,
        {"open_caps": "cap", "others": "weight"},
    )
    capped_size = F.lit(total_cap or 0) - F.col("open_caps") - F.col("cap")
    candidate_level = (fraction * (total_size or 0) - capped_size) / (
        F.col("others") + F.col("weight")
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return sources.select("origin", "source_size", target.alias("target"))
