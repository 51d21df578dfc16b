"""Exact counts of frequent item pairs, without enumerating the pairs of the largest baskets.

A pair that shares ``n`` baskets shares at least one that is not among the ``n - 1`` largest
baskets of either item. Those baskets are therefore excluded from candidate generation for each
item, and only looked up when verifying the candidates. This is the prefix filter of
set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). A single huge basket is excluded
for all of its items and generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.operators.joins import skew_join
from shortfall.storage import checkpoint

# Approximate items per block in the self-join, so that a large basket is split across tasks.
BLOCK_ITEMS = 500


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` baskets.

    ``basket_items`` holds distinct, non-null rows of ``basket`` and ``item`` and is read several
    times. The result has ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a``, ``baskets_b``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.expr("count(*) AS size"))
    with_basket_size = checkpoint(skew_join(basket_items, basket_sizes, ["basket"]))
    profiles = checkpoint(_build_item_profiles(with_basket_size, min_support))
    prefix_entries = skew_join(with_basket_size, profiles, ["item"]).where(
        "size > 1 AND NOT array_contains(aside, basket)"
    )
    # A basket excluded for one item still counts for the pair if it contains the other item.
    lookups_expr = """concat(
        transform(aside_a, basket -> struct(basket AS basket, item_b AS item)),
        transform(
            array_except(aside_b, aside_a), basket -> struct(basket AS basket, item_a AS item)
        )
    )"""
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b", "seen"]
    candidates = _generate_candidate_pairs(prefix_entries)
    for side in "ab":
        side_profiles = profiles.toDF(
            *[f"{column}_{side}" for column in profiles.columns]
        )
        candidates = skew_join(candidates, side_profiles, [f"item_{side}"])
    return (
        candidates.selectExpr(*pair_columns, f"inline_outer({lookups_expr})")
        .join(with_basket_size, ["basket", "item"], "left")
        .groupBy(*pair_columns)
        .agg((F.col("seen") + F.count("size")).alias("baskets_both"))
        .where(F.col("baskets_both") >= min_support)
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
    )


def _build_item_profiles(with_basket_size: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent item's support (``baskets``) and its excluded baskets (``aside``)."""
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    excluded_baskets = (
        with_basket_size.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_support)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("aside"))
    )
    return (
        with_basket_size.groupBy("item")
        .agg(F.expr("count(*) AS baskets"))
        .where(F.col("baskets") >= min_support)
        .join(excluded_baskets, "item", "left")
        .withColumn("aside", F.coalesce("aside", F.array()))
    )


def _generate_candidate_pairs(prefix_entries: DataFrame) -> DataFrame:
    """Return candidate pairs, with ``seen`` counting shared baskets excluded for neither item."""
    num_blocks = f"ceil(size / {BLOCK_ITEMS})"
    left = prefix_entries.selectExpr(
        "basket", "item AS item_a", f"pmod(xxhash64(item), {num_blocks}) block"
    )
    right = prefix_entries.selectExpr(
        "basket", "item AS item_b", f"explode(sequence(0L, {num_blocks} - 1)) AS block"
    )
    return (
        left.join(right, ["basket", "block"])
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.expr("count(*) AS seen"))
    )
