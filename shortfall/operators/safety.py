"""Compute the safety stock that each line must hold in addition to its orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.quantities import cast_to_total, first_non_null
from shortfall.operators.joins import broadcast_if_small
from shortfall.operators.lines import assign_lines
from shortfall.vocabulary import NOT_STOCKED_PREFIX

# Total capacity of a kanban row's containers; null if either factor is null.
KANBAN_QUANTITY = cast_to_total("num_of_containers * container_capacity")


def compute_safety_targets(
    safety_stock: DataFrame,
    kanban: DataFrame,
    production_lines: DataFrame,
    departments: DataFrame,
    not_stocked_prefix: str = NOT_STOCKED_PREFIX,
) -> DataFrame:
    """Compute safety stock per line, material and plant from the export of the line's department.

    Duplicate rows are not summed: the first non-null level is used. At the department's kanban
    plant (``uses_kanban``), the quantity of the material's first kanban row is added. A null
    level stays null.
    """
    stocked_materials = safety_stock.withColumnRenamed(
        "department", "exported_by"
    ).where(~F.startswith("mat_number", F.lit(not_stocked_prefix)))
    base_levels = (
        assign_lines(stocked_materials, production_lines)
        .where("exported_by = department AND plant IS NOT NULL")
        .groupBy("mat_number", "plant", "department", "line")
        .agg(
            first_non_null("mat_description", "mat_description"),
            first_non_null("safety_stock", "level"),
        )
    )
    kanban_quantities = kanban.groupBy("mat_number").agg(
        F.expr(f"min_by({KANBAN_QUANTITY}, source_row) AS kanban_quantity")
    )
    kanban_plants = broadcast_if_small(
        departments.selectExpr("department", "kanban_plant")
    )
    target_level = cast_to_total(
        "level + if(plant = kanban_plant, coalesce(kanban_quantity, 0), 0)"
    )
    return (
        base_levels.join(kanban_plants, "department", "left")
        .join(kanban_quantities, "mat_number", "left")
        .selectExpr(
            "department",
            "line",
            "mat_number",
            "plant",
            "mat_description",
            f"{target_level} AS safety_stock",
            "plant <=> kanban_plant AS uses_kanban",
        )
    )
