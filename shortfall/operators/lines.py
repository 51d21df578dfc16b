"""Match products to the production lines that make them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.operators.joins import broadcast_if_small


def product_rules(production_lines: DataFrame) -> DataFrame:
    """Build one rule per line, controller and prefix; a product matches at most one per line.

    A prefix that extends another prefix of the same line is redundant and is dropped. The
    remaining prefixes cannot overlap, so matches need no deduplication.
    """
    return production_lines.selectExpr(
        "line",
        "department",
        "explode(array_distinct(controllers)) AS rule_controller",
        """explode(filter(
            array_distinct(prefixes),
            own -> NOT exists(
                array_compact(prefixes), other -> other <> own AND startswith(own, other)
            )
        )) AS rule_prefix""",
    )


def assign_lines(products: DataFrame, production_lines: DataFrame) -> DataFrame:
    """Join each product row to every matching line, adding ``line`` and ``department``.

    A line matches if it lists the ``mrp_controller`` and the ``mat_description`` starts with
    one of its prefixes (a literal, case-sensitive match). Unmatched rows are dropped.
    """
    join_condition = F.expr(
        "mrp_controller = rule_controller AND startswith(mat_description, rule_prefix)"
    )
    rules = broadcast_if_small(product_rules(production_lines))
    return products.join(rules, join_condition).drop("rule_controller", "rule_prefix")


def list_lines(products: DataFrame, production_lines: DataFrame) -> DataFrame:
    """Add ``lines``, a sorted, possibly empty array of matching lines, preserving the row count."""
    rules = (
        product_rules(production_lines)
        .groupBy(F.expr("rule_controller AS mrp_controller"))
        .agg(F.expr("sort_array(collect_list(struct(line, rule_prefix))) AS rules"))
    )
    matching_rules = (
        "filter(rules, rule -> startswith(mat_description, rule.rule_prefix))"
    )
    return (
        products.join(broadcast_if_small(rules), "mrp_controller", "left")
        .withColumn("lines", F.expr(f"coalesce({matching_rules}.line, array())"))
        .drop("rules")
    )
