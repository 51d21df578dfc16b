"""Pool-level netting: aggregate supply first so each order and safety stock level counts once.

A pool is the demand that shares supply on one line and snapshot date. All make-to-stock demand
for a material at a plant forms its general pool; each make-to-order item is a separate pool.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import cast_to_total, zero_if_null, shortage, total
from shortfall.operators.joins import broadcast_if_small, skew_join
from shortfall.operators.netting import IS_MADE_TO_STOCK
from shortfall.operators.ordered import with_preceding_totals
from shortfall.operators.supply import (
    STOCK_JOIN_KEYS,
    explode_departments,
    with_stock_holder,
)
from shortfall.operators.workload import (
    PartitioningPlan,
    with_partition_keys,
    join_copartitioned,
)
from shortfall.vocabulary import GENERAL_POSITION, ORDER_KEYS

LOCATION_KEYS = ("snapshot_date", "line", "mat_number", "delivery_plant")
POOL_KEYS = ("mat_number", "snapshot_date", "delivery_plant", "line", *ORDER_KEYS)

IS_GENERAL_POOL = "({})".format(
    " AND ".join(f"{key} = '{GENERAL_POSITION}'" for key in ORDER_KEYS)
)


def with_pool_keys(requirements: DataFrame) -> DataFrame:
    """Replace the order keys of make-to-stock rows with those of the general pool."""
    return requirements.withColumns(
        {
            key: F.expr(f"if({IS_MADE_TO_STOCK}, '{GENERAL_POSITION}', {key})")
            for key in ORDER_KEYS
        }
    )


def with_pool_supply(
    df: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    departments: DataFrame,
    hot_pools: bool = False,
) -> DataFrame:
    """Add the total ``transit_quantity`` and ``stock_quantity`` of each row's pool.

    Set ``hot_pools`` to use a skew join when the number of rows per pool is unbounded.
    """
    # Transit uses the stock join keys so both joins share one shuffle of df. Unlike stock, it only
    # counts for an order item at the item's plant, so quantities are stored in a map by plant.
    transit_totals = (
        explode_departments(_shared_transit(transit, departments))
        .groupBy(*STOCK_JOIN_KEYS, "delivery_plant")
        .agg(total("transit_quantity", "amount"))
        .groupBy(*STOCK_JOIN_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(delivery_plant, amount))) AS per_plant"
            )
        )
    )
    keyed_stock = with_stock_holder(explode_departments(stock))
    stock_totals = keyed_stock.groupBy(*STOCK_JOIN_KEYS).agg(total("stock_quantity"))

    keys = list(STOCK_JOIN_KEYS)
    if hot_pools:
        joined = skew_join(
            _with_holder_key(df),
            stock_totals.join(transit_totals, keys, "full"),
            keys,
            "left",
        )
    else:
        joined = (
            _with_holder_key(df)
            .join(transit_totals, keys, "left")
            .join(stock_totals, keys, "left")
        )
    return joined.withColumns(
        {
            "transit_quantity": zero_if_null("per_plant[delivery_plant]"),
            "stock_quantity": zero_if_null("stock_quantity"),
        }
    )


def _with_holder_key(df: DataFrame) -> DataFrame:
    return with_stock_holder(
        df.withColumn("reserved", F.expr(f"NOT {IS_GENERAL_POOL}"))
    )


def _shared_transit(transit: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the stock holder keys and the ``departments`` that read each transit row's export."""
    departments_by_site = departments.groupBy(
        F.expr("transit_site AS export_site")
    ).agg(F.expr("sort_array(collect_list(department)) AS departments"))
    inbound = transit.withColumnRenamed("plant", "delivery_plant")
    return _with_holder_key(
        inbound.join(broadcast_if_small(departments_by_site), "export_site")
    )


def _with_colocated_supply(
    df: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    departments: DataFrame,
    partitioning: PartitioningPlan,
) -> DataFrame:
    """Like ``with_pool_supply``, but avoid shuffling a ``df`` already partitioned by ``gather``."""
    transit_keys = (*STOCK_JOIN_KEYS, "delivery_plant")
    for quantity_col, supply, keys in (
        ("transit_quantity", _shared_transit(transit, departments), transit_keys),
        ("stock_quantity", with_stock_holder(stock), STOCK_JOIN_KEYS),
    ):
        department_supply = explode_departments(partitioning.gather(supply))
        totals = department_supply.groupBy(*with_partition_keys(*keys)).agg(
            total(quantity_col)
        )
        df = join_copartitioned(df, totals, keys).withColumn(
            quantity_col, zero_if_null(quantity_col)
        )
    return df


def consolidate_pools(
    requirements: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    departments: DataFrame,
    partitioning: PartitioningPlan | None = None,
) -> DataFrame:
    """Return one row per pool with its demand, supply and remaining quantity to produce."""
    partitioning = partitioning or PartitioningPlan.of(requirements, transit, stock)
    group_keys = [*POOL_KEYS, "department"]
    demand_cols = ["orders_quantity", "safety_stock"]
    columns = [
        *LOCATION_KEYS,
        *ORDER_KEYS,
        *demand_cols,
        "transit_quantity",
        "stock_quantity",
    ]

    def aggregate_copartitioned(df: DataFrame, *supply: DataFrame) -> DataFrame:
        partitioned = partitioning.gather(_with_holder_key(df))
        pools = partitioned.groupBy(*with_partition_keys(*group_keys, "reserved")).agg(
            *map(total, demand_cols)
        )
        return _with_colocated_supply(
            pools, *supply, departments, partitioning
        ).selectExpr(*columns)

    def aggregate_skewed(df: DataFrame, *supply: DataFrame) -> DataFrame:
        pools = df.groupBy(*group_keys).agg(*map(total, demand_cols))
        return with_pool_supply(pools, *supply, departments).selectExpr(*columns)

    return partitioning.route(
        aggregate_copartitioned,
        aggregate_skewed,
        with_pool_keys(requirements),
        transit,
        stock,
    ).withColumns(
        {
            "to_be_produced_all": shortage("orders_quantity + safety_stock"),
            "to_be_produced_gr_c": shortage("orders_quantity"),
        }
    )


def allocate_supply(
    demand: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    departments: DataFrame,
    partitioning: PartitioningPlan | None = None,
) -> DataFrame:
    """Allocate each pool's supply to its order items, earliest dispatch date first.

    Null dates sort last, order keys break ties, and no supply is reserved for safety stock. Each
    item draws on the supply left after ``ahead``, the running total of preceding items' demand.
    """
    partitioning = partitioning or PartitioningPlan.of(demand, transit, stock)
    item_keys = dict(zip(("item_number", "item_position"), ORDER_KEYS))
    positive_demand = demand.where("orders_quantity > 0").selectExpr(
        "*", *[f"{key} AS {alias}" for alias, key in item_keys.items()]
    )
    group_keys = [*POOL_KEYS, "department", *item_keys, "dispatch_date"]
    columns = [
        *group_keys,
        "orders_quantity",
        "ahead",
        "transit_quantity",
        "stock_quantity",
    ]
    sort_order = [F.asc_nulls_last("dispatch_date"), *map(F.asc, item_keys)]

    def aggregate_copartitioned(df: DataFrame, *supply: DataFrame) -> DataFrame:
        # Lead with a hash of the pool keys to speed up the sort.
        pool_window = Window.partitionBy(
            F.hash(*POOL_KEYS), *with_partition_keys(*POOL_KEYS)
        )
        preceding = pool_window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # The pool's order keys can be derived from the item keys, so drop them before the shuffle.
        partitioned = partitioning.gather(_with_holder_key(df).drop(*ORDER_KEYS))
        running_totals = (
            with_pool_keys(
                partitioned.withColumns(
                    {key: F.col(alias) for alias, key in item_keys.items()}
                )
            )
            .groupBy(*with_partition_keys(*group_keys, "reserved"))
            .agg(total("orders_quantity"))
            .withColumn(
                "ahead", F.coalesce(F.sum("orders_quantity").over(preceding), F.lit(0))
            )
        )
        return _with_colocated_supply(
            running_totals, *supply, departments, partitioning
        ).selectExpr(*columns)

    def aggregate_skewed(df: DataFrame, *supply: DataFrame) -> DataFrame:
        items = df.groupBy(*group_keys).agg(total("orders_quantity"))
        running_totals = with_preceding_totals(
            items, POOL_KEYS, sort_order, {"ahead": "orders_quantity"}
        )
        return with_pool_supply(
            running_totals, *supply, departments, hot_pools=True
        ).selectExpr(*columns)

    remaining_supply = "greatest(stock_quantity + transit_quantity - ahead, 0)"
    allocated = f"least(orders_quantity, {remaining_supply})"
    return partitioning.route(
        aggregate_copartitioned,
        aggregate_skewed,
        with_pool_keys(positive_demand),
        transit,
        stock,
    ).selectExpr(
        *LOCATION_KEYS,
        *[f"{alias} AS {key}" for alias, key in item_keys.items()],
        "dispatch_date",
        "orders_quantity",
        f"{cast_to_total(allocated)} AS allocated_quantity",
        f"{cast_to_total(f'orders_quantity - {allocated}')} AS open_quantity",
    )
