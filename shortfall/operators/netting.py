"""Net orders and safety stock against stock and goods in transit.

Make-to-stock demand is netted per material and plant. Make-to-order demand is netted row by
row, once against each combination of a transit row and a stock row reserved for it. Duplicate
rows multiply those combinations, so they are collapsed into one row with a ``copies`` count.
Totals are weighted by that count, and only ``explode_copies`` expands it back into rows.
The combinations of an item with many distinct rows are distributed across tasks.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shortfall.functions.quantities import cast_to_total, shortage, total
from shortfall.operators.joins import (
    crowded_keys,
    filter_hot_key_candidates,
    monthly_join,
    many_to_many_join,
)
from shortfall.operators.snapshots import Calendar, replicate_across_snapshots
from shortfall.operators.supply import (
    STOCK_JOIN_KEYS,
    TRANSIT_JOIN_KEYS,
    explode_departments,
    with_export_site,
    with_stock_holder,
)
from shortfall.operators.workload import (
    PARTITION_KEYS,
    PartitioningPlan,
    with_partition_keys,
    join_copartitioned,
)
from shortfall.vocabulary import (
    GENERAL_POSITION,
    GENERAL_STOCK,
    GROUPED_ORDERS,
    ORDER_KEYS,
    due_column,
    shortage_column,
)

# The columns that identify a demand or netting row to a planner.
LABEL_COLUMNS = (
    "snapshot_date",
    "line",
    "mat_number",
    "delivery_plant",
    *ORDER_KEYS,
    "mat_description",
    "special_stock_indicator",
)

IS_MADE_TO_STOCK = f"special_stock_indicator = '{GENERAL_STOCK}'"

_COPIES_PER_BLOCK = 10_000

# A transform applied within each branch of the netting. It receives the rows and the partition
# keys to add to a grouping to avoid a shuffle; the keys are empty for the skewed-material branch.
type Step = Callable[[DataFrame, Sequence[str]], DataFrame]


def order_quantity_columns(horizons: tuple[int, ...]) -> list[str]:
    """Return the column names for the total order quantity and the quantity due per horizon."""
    return ["orders_quantity", *map(due_column, horizons)]


def union_requirements(
    demand: DataFrame, targets: DataFrame, departments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Union the order rows with the safety stock targets, replicated across all snapshots."""
    if len(calendar) > 1:
        # Targets are small until replicated per day, so Spark would give them too few partitions.
        num_partitions = int(
            demand.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        targets = targets.repartition(num_partitions, "mat_number")
    safety_requirements = targets.selectExpr(
        "department",
        "line",
        "mat_number",
        "plant AS delivery_plant",
        *[f"'{GENERAL_POSITION}' AS {key}" for key in ORDER_KEYS],
        "mat_description",
        f"'{GENERAL_STOCK}' AS special_stock_indicator",
        "safety_stock",
        "false AS is_order",
    )
    requirements = demand.selectExpr("*", "true AS is_order").unionByName(
        replicate_across_snapshots(safety_requirements, calendar),
        allowMissingColumns=True,
    )
    return with_export_site(requirements, departments)


def join_transit(
    requirements: DataFrame, transit: DataFrame, hot_keys: list[Row] | None = None
) -> DataFrame:
    """Left-join each requirement to the transit rows that can supply it.

    Reserved transit matches its order item. Pooled transit shares its order keys only with the
    safety stock target, so it never matches a material without one. Duplicate transit rows are
    counted in ``copies``.
    """
    hot_keys = _find_hot_transit_keys(transit) if hot_keys is None else hot_keys
    joined = many_to_many_join(
        requirements,
        _aggregate_transit_lots(transit),
        TRANSIT_JOIN_KEYS,
        "left",
        hot_keys,
        monthly_join,
    )
    return joined.withColumn("copies", F.expr("coalesce(copies, 1)"))


def join_transit_expanded(requirements: DataFrame, transit: DataFrame) -> DataFrame:
    """Join like ``join_transit``, but produce one row per copy directly from the join.

    Duplicate transit rows differ in ``source_row``, so they are also distributed across tasks.
    """
    supply = transit.withColumnRenamed("plant", "delivery_plant")
    hot_keys = crowded_keys(supply.where("reserved"), TRANSIT_JOIN_KEYS)
    return many_to_many_join(
        requirements, supply.drop("reserved"), TRANSIT_JOIN_KEYS, "left", hot_keys
    )


def net_requirements(
    requirements: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    horizons: tuple[int, ...],
    workload: PartitioningPlan | None = None,
    reduce_fn: Step | None = None,
) -> DataFrame:
    """Compute the netting rows, each with its quantities to produce and its ``copies`` count.

    A surplus on one row never covers a shortage on another, and every horizon is netted against
    the full supply. If ``reduce_fn`` is given, it is applied to the rows and its output returned.
    """
    quantity_columns = [*order_quantity_columns(horizons), "safety_stock"]
    shortage_exprs = {
        "to_be_produced_all": shortage("orders_quantity + safety_stock"),
        "to_be_produced_gr_c": shortage("orders_quantity"),
        **{
            shortage_column(horizon): shortage(due_column(horizon))
            for horizon in horizons
        },
    }
    columns = [
        "department",
        "copies",
        *LABEL_COLUMNS,
        *quantity_columns,
        "transit_quantity",
        "stock_quantity",
    ]

    def compute_shortages(
        with_supply: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        netted = with_supply.withColumns(shortage_exprs)
        return (
            reduce_fn(netted, partition_keys)
            if reduce_fn
            else netted.selectExpr(*columns, *shortage_exprs)
        )

    return join_supply(
        requirements,
        transit,
        stock,
        quantity_columns,
        workload=workload,
        finish=compute_shortages,
    )


def join_supply(
    requirements: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    quantity_columns: Sequence[str],
    split_by: Sequence[str] = (),
    workload: PartitioningPlan | None = None,
    finish: Step | None = None,
) -> DataFrame:
    """Join requirements to transit and stock, returning netting rows with non-null quantities.

    With ``split_by``, a pool yields one row per value of those columns, each with the full stock.
    Without a ``workload``, the inputs are evaluated an extra time to count their rows.
    """
    sum_columns = [*quantity_columns, "transit_quantity"]
    keyed_stock = with_stock_holder(stock)
    with ThreadPoolExecutor() as executor:
        transit_future = executor.submit(_find_hot_transit_keys, transit)
        hot_stock_keys = _find_hot_stock_keys(keyed_stock)
    hot_transit_keys = transit_future.result()
    workload = (
        workload or PartitioningPlan.of(requirements, transit, stock)
    ).with_busy(key.mat_number for key in (*hot_transit_keys, *hot_stock_keys))

    def finalize(joined: DataFrame, partition_keys: Sequence[str] = ()) -> DataFrame:
        with_supply = joined.withColumns(
            {
                "stock_quantity": F.expr("coalesce(stock_quantity, 0)"),
                "copies": F.expr("copies * coalesce(stock_copies, 1)"),
            }
        )
        return (
            finish(with_supply, partition_keys)
            if finish
            else with_supply.drop("_month")
        )

    def join_unskewed(
        requirements: DataFrame, transit: DataFrame, stock: DataFrame
    ) -> DataFrame:
        with_transit = join_transit(requirements, transit, []).withColumn(
            "reserved", F.expr(f"({IS_MADE_TO_STOCK}) IS NOT TRUE")
        )
        pooled = _aggregate_pools(
            workload.gather(with_stock_holder(with_transit)),
            sum_columns,
            [*split_by, *PARTITION_KEYS],
        )
        stock_lots = _aggregate_stock_lots(
            workload.gather(stock), with_partition_keys(*STOCK_JOIN_KEYS)
        )
        return finalize(
            join_copartitioned(pooled, stock_lots, STOCK_JOIN_KEYS), PARTITION_KEYS
        )

    def join_skewed(
        requirements: DataFrame, transit: DataFrame, stock: DataFrame
    ) -> DataFrame:
        with_transit = join_transit(requirements, transit, hot_transit_keys)
        pooled = with_stock_holder(
            _aggregate_pools(with_transit, sum_columns, split_by)
        )
        return finalize(
            many_to_many_join(
                pooled,
                _aggregate_stock_lots(stock),
                STOCK_JOIN_KEYS,
                "left",
                hot_stock_keys,
            )
        )

    return workload.route(
        join_unskewed, join_skewed, requirements, transit, keyed_stock
    )


def _aggregate_pools(
    with_transit: DataFrame, quantity_columns: Sequence[str], split_by: Sequence[str]
) -> DataFrame:
    """Sum make-to-stock rows per material and plant, and count duplicate make-to-order rows.

    One aggregation does both, so the orders are read and joined once: the ``own`` grouping key
    holds all the values of a make-to-order row and is null for a make-to-stock row.
    """
    pool_keys = ["mat_number", "snapshot_date", "delivery_plant", "department", "line"]
    group_keys = list(dict.fromkeys([*pool_keys, "special_stock_indicator", *split_by]))
    item_fields = ", ".join([*ORDER_KEYS, "mat_description"])
    make_to_order_key = F.expr(
        f"if({IS_MADE_TO_STOCK}, NULL, struct({item_fields}, {', '.join(quantity_columns)})) AS own"
    )
    grouped = with_transit.groupBy(*group_keys, make_to_order_key).agg(
        F.expr("sum(copies) AS copies"),
        F.expr(
            f"if(bool_or(is_order), '{GROUPED_ORDERS}', '{GENERAL_POSITION}') AS pool_key"
        ),
        F.expr(
            f"min(struct(NOT is_order, {item_fields})) FILTER (WHERE {IS_MADE_TO_STOCK}) AS leader"
        ),
        *[
            F.expr(
                f"sum({weight_by_copies(name)}) FILTER (WHERE {IS_MADE_TO_STOCK}) AS {name}"
            )
            for name in quantity_columns
        ],
    )
    return grouped.selectExpr(
        *group_keys,
        "own IS NOT NULL AS reserved",
        *[f"coalesce(own.{key}, pool_key) AS {key}" for key in ORDER_KEYS],
        "coalesce(own.mat_description, leader.mat_description) AS mat_description",
        *[
            cast_to_total(f"coalesce(own.{name}, {name}, 0)") + f" AS {name}"
            for name in quantity_columns
        ],
        "if(own IS NULL, 1, copies) AS copies",
    )


def _aggregate_transit_lots(transit: DataFrame) -> DataFrame:
    """Count reserved rows per key and quantity. Pooled rows are pre-summed and need no shuffle."""
    supply = transit.withColumnRenamed("plant", "delivery_plant")
    lot_keys = [*TRANSIT_JOIN_KEYS, "transit_quantity"]
    reserved = (
        supply.where("reserved").groupBy(*lot_keys).agg(F.expr("count(*) AS copies"))
    )
    return reserved.union(
        supply.where("NOT reserved").selectExpr(*lot_keys, "1L AS copies")
    )


def _find_hot_transit_keys(transit: DataFrame) -> list[Row]:
    return crowded_keys(
        _aggregate_transit_lots(transit.where("reserved")), TRANSIT_JOIN_KEYS
    )


def _find_hot_stock_keys(keyed_stock: DataFrame) -> list[Row]:
    candidates = filter_hot_key_candidates(
        keyed_stock.where("reserved"), ["mat_number", "snapshot_date", *ORDER_KEYS]
    )
    return crowded_keys(_aggregate_stock_lots(candidates), STOCK_JOIN_KEYS)


def _aggregate_stock_lots(
    keyed_stock: DataFrame, keys: Sequence[str] = STOCK_JOIN_KEYS
) -> DataFrame:
    """Sum unreserved stock per plant, and count reserved rows per key and quantity."""
    return (
        explode_departments(keyed_stock)
        .groupBy(*keys, F.expr("if(reserved, stock_quantity, NULL) AS own_quantity"))
        .agg(F.expr("sum(stock_quantity) AS summed"), F.expr("count(*) AS stock_rows"))
        .selectExpr(
            *keys,
            "coalesce(own_quantity, summed) AS stock_quantity",
            "if(reserved, stock_rows, 1) AS stock_copies",
        )
    )


def weight_by_copies(quantity: str) -> str:
    """Return SQL for ``quantity`` times ``copies``. Most rows have one copy and skip multiplying."""
    return f"if(copies = 1, {quantity}, {quantity} * copies)"


def netting_total(quantity: str, alias: str | None = None) -> Column:
    """Return an aggregate for the exact sum of ``quantity``, weighted by ``copies``."""
    return total(weight_by_copies(quantity), alias or quantity)


def explode_copies(netting: DataFrame) -> DataFrame:
    """Expand to one row per copy. ``netting`` is read twice, so materialize it first.

    The first block of a row's copies is exploded without a shuffle. Only overflow blocks, which
    few rows have, are repartitioned, so that a very large count is distributed across tasks.
    """
    block_size = _COPIES_PER_BLOCK
    overflow_blocks = (
        netting.where(f"copies > {block_size}")
        .selectExpr(
            "*", f"explode(sequence({block_size}L, copies - 1, {block_size}L)) AS done"
        )
        .repartition(
            "mat_number", "snapshot_date", *ORDER_KEYS, "orders_quantity", "done"
        )
    )
    return (
        netting.selectExpr("*", "0L AS done")
        .union(overflow_blocks)
        .selectExpr(
            "*", f"explode(sequence(1L, least(copies - done, {block_size}L))) AS copy"
        )
        .drop("copies", "done", "copy")
    )
