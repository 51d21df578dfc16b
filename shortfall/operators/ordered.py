"""Running aggregates over ordered groups that may be too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into roughly
equal sizes, so a large group spans many partitions. Each partition is scanned independently, then
corrected with its first group's carry-over from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.storage import checkpoint


def with_preceding_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add a running total per entry of ``sums`` over the group's preceding rows, starting at 0.

    Ties in ``order`` are broken arbitrarily. If ``groups`` is empty, all rows form one group.
    """
    return _aggregate_preceding_rows(
        df, groups, order, sums, "sum({})", "coalesce({}, 0) + coalesce({}, 0)"
    )


def with_previous_values(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    exprs: Mapping[str, str],
) -> DataFrame:
    """Add a column per entry of ``exprs`` with the last preceding non-null value in the group."""
    return _aggregate_preceding_rows(
        df, groups, order, exprs, "last({}, true)", "coalesce({1}, {0})"
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    exprs: Mapping[str, str],
    agg_template: str,
    merge_template: str,
) -> DataFrame:
    """Aggregate ``exprs`` over the preceding rows of each group.

    ``agg_template`` is an SQL aggregate; ``merge_template`` merges its earlier and later results.
    """
    input_columns = df.columns
    if not groups:
        df = df.selectExpr("*", "true AS _whole")
        groups = ["_whole"]
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = Window.partitionBy(*groups, "_range").orderBy(*order)
    preceding_rows = local_window.rowsBetween(*preceding_frame)
    local_aggs = {
        name: F.expr(agg_template.format(expr)).over(preceding_rows)
        for name, expr in exprs.items()
    }
    # Range boundaries are sampled, so checkpoint to keep them identical for both reads below.
    local_results = checkpoint(
        df.repartitionByRange(*groups, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumns(
            {
                **local_aggs,
                "_goes_on": F.expr("lead(true, 1, false)").over(local_window),
            }
        )
    ).selectExpr("*", f"struct({', '.join(groups)}) AS _group")

    # Only the first and last groups of a partition can span a partition boundary.
    merged_fields = ", ".join(
        f"{merge_template.format(name, expr)} AS {name}" for name, expr in exprs.items()
    )
    group_summary = f"struct(_group, {merged_fields})"
    preceding_partitions = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding_frame)
    )
    carry_over = (
        local_results.where("NOT _goes_on")
        .groupBy("_range")
        .agg(
            F.expr(
                f"array_distinct(array(min({group_summary}), max({group_summary}))) AS edges"
            )
        )
        .selectExpr("_range", "inline(edges)")
        .withColumns(
            {
                f"_{name}": F.expr(agg_template.format(name)).over(preceding_partitions)
                for name in exprs
            }
        )
        .drop(*exprs)
    )
    # At most two rows per shuffle partition are broadcast, regardless of data size.
    return local_results.join(
        F.broadcast(carry_over), ["_range", "_group"], "left"
    ).selectExpr(
        *input_columns,
        *[f"{merge_template.format(f'_{name}', name)} AS {name}" for name in exprs],
    )
