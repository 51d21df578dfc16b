"""Tests that results can be recomputed after executor loss."""

import pytest

from shortfall.catalog import discover_queries
from shortfall.statements import load_statement
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and evict all cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "net_requirements",
        "allocate_supply_to_orders",
        "material_abc_classes",
        "order_po_clusters",
    ],
)
def test_result_is_recomputed_after_executor_loss(spark, small_dir, as_if_large, name):
    result = discover_queries()[name](spark, small_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(result, load_statement(name), small_dir)
