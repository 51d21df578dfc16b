"""The production plan: every stage from the order export to the KPIs, across all lines."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.joins import semi_join
from shortfall.operators.kpis import horizon_curve, horizon_steps, line_kpis
from shortfall.operators.lines import assign_lines, list_lines
from shortfall.operators.netting import Step, net_requirements, union_requirements
from shortfall.operators.orders import (
    parse_orders,
    prepare_orders,
    resolve_orders,
    split_by_horizon,
)
from shortfall.operators.pools import allocate_supply, consolidate_pools
from shortfall.operators.routes import missing_routes
from shortfall.operators.safety import compute_safety_targets
from shortfall.operators.snapshots import (
    Calendar,
    filter_by_dates,
    replicate_across_snapshots,
    get_snapshot_dates,
)
from shortfall.operators.supply import department_stock, shared_stock, transit_supply
from shortfall.operators.workload import PartitioningPlan
from shortfall.session import get_initial_partitions
from shortfall.sources.schemas import DAILY_TABLES
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import COMPACT_CODEC, write_out
from shortfall.vocabulary import DEFAULT_HORIZONS, ORDER_NUMBER


class ProductionPlan:
    """The stages of the netting pipeline as lazy DataFrames.

    Snapshot dates and lines are netted independently within a single Spark plan, so more days,
    lines or horizons add no scans or joins. Accessing a netting stage eagerly looks up the
    calendar, the most frequent materials, and skewed items with many links or supply rows.

    Args:
        tables: The input tables. Each stage scans only the ones it needs.
        horizons: Working days ahead for which demand and shortages are reported.
        days: Snapshot dates to net. Defaults to all dates in ``open_orders``.
    """

    def __init__(
        self,
        tables: Tables,
        horizons: Iterable[int] = DEFAULT_HORIZONS,
        days: Iterable[date] | None = None,
    ):
        self.horizons = tuple(dict.fromkeys(horizons))
        if any(horizon < 0 for horizon in self.horizons):
            raise ValueError(f"Horizons must not be negative: {self.horizons}")
        self.days = None if days is None else sorted(set(days))
        if self.days is not None:
            filtered_tables = {
                name: filter_by_dates(tables[name], self.days) for name in DAILY_TABLES
            }
            tables = tables.replacing(**filtered_tables)
        self.tables = tables

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: Inputs,
        horizons: Iterable[int] = DEFAULT_HORIZONS,
    ) -> ProductionPlan:
        """Create a plan over all snapshots of the tables in ``data_dir``."""
        return cls(Tables(spark, data_dir), horizons)

    def for_department(self, department: str) -> ProductionPlan:
        """Return a copy of the plan filtered to one department's lines."""
        in_department = F.col("department") == department
        tables = self.tables.replacing(
            production_lines=self.tables.production_lines.where(in_department),
            departments=self.tables.departments.where(in_department),
            safety_stock=self.tables.safety_stock.where(in_department),
        )
        return ProductionPlan(tables, self.horizons, self.days)

    def with_orders_prepared_once(self, totals_only: bool = False) -> ProductionPlan:
        """Return a copy of the plan with prepared orders materialized for validation and netting.

        The ERP item table includes all closed items, so it is much larger than a day's orders.
        It is filtered to the plan's orders, and only data needed for validation and the plan's
        lines is kept. With ``totals_only``, descriptions are truncated to the longest line prefix,
        since only ``detail`` shows the full text.
        """
        tables = self.tables
        order_items = semi_join(tables.order_items, tables.open_orders, [ORDER_NUMBER])
        description = F.expr("if(size(lines) > 0, mat_description, NULL)")
        if totals_only:
            prefixes = tables.production_lines.selectExpr("explode(prefixes) AS prefix")
            (max_prefix_length,) = prefixes.selectExpr(
                "coalesce(max(length(prefix)), 0)"
            ).first()
            description = F.substring(description, 1, max_prefix_length)
        pruned_orders = (
            list_lines(self.orders, tables.production_lines)
            .withColumn("mat_description", description)
            .drop("lines", "receiver", "received_at")
        )
        plan = ProductionPlan(
            tables.replacing(order_items=order_items), self.horizons, self.days
        )
        plan.prepared = write_out(
            plan.prepare(pruned_orders), compression=COMPACT_CODEC
        )
        assigned_orders = assign_lines(plan.prepared, self.tables.production_lines)
        plan.demand = split_by_horizon(assigned_orders, self.horizons)
        return plan

    @cached_property
    def calendar(self) -> Calendar:
        """The snapshot dates to net. Triggers a scan unless ``days`` was provided."""
        return (
            get_snapshot_dates(self.tables.open_orders)
            if self.days is None
            else self.days
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The order export with typed quantities and dates."""
        return parse_orders(self.tables.open_orders)

    @cached_property
    def prepared(self) -> DataFrame:
        """Orders with site, plant, stock class and dispatch date, even if they match no line."""
        return self.prepare(self.orders)

    @cached_property
    def missing_routes(self) -> DataFrame:
        """Routes required by prepared orders but missing from the timetable."""
        return missing_routes(self.prepared)

    @cached_property
    def demand(self) -> DataFrame:
        """Prepared orders per line, with the quantity due within each horizon.

        Lines are assigned first, so unassigned rows and unused descriptions are not shuffled
        in the join with the ERP order items.
        """
        assigned_orders = assign_lines(
            self.tables.open_orders, self.tables.production_lines
        )
        return split_by_horizon(
            self.prepare(parse_orders(assigned_orders)), self.horizons
        )

    @cached_property
    def targets(self) -> DataFrame:
        """Safety stock targets per line, material and plant."""
        tables = self.tables
        return compute_safety_targets(
            tables.safety_stock,
            tables.kanban,
            tables.production_lines,
            tables.departments,
            tables.rules.not_stocked_prefix,
        )

    @cached_property
    def needs(self) -> DataFrame:
        """The union of demand and safety stock targets."""
        return union_requirements(
            self.demand, self.targets, self.tables.departments, self.calendar
        )

    @cached_property
    def transit(self) -> DataFrame:
        """Reserved and pooled goods in transit."""
        return transit_supply(self.tables.in_transit, self.tables.po_assignments)

    @cached_property
    def stock(self) -> DataFrame:
        """Stock in each department's finished-goods locations."""
        return department_stock(self.tables.stock, self.tables.departments)

    @cached_property
    def shared_stock(self) -> DataFrame:
        """Like ``stock``, but each source row appears once with a list of its departments."""
        return shared_stock(self.tables.stock, self.tables.departments)

    @cached_property
    def workload(self) -> PartitioningPlan:
        """The partitioning plan for netting. Triggers a scan of the exports' material numbers."""
        safety_levels = replicate_across_snapshots(
            self.tables.safety_stock, self.calendar
        )
        return PartitioningPlan.of(
            safety_levels, *[self.tables[name] for name in DAILY_TABLES]
        )

    @cached_property
    def detail(self) -> DataFrame:
        """Netting rows with descriptions; duplicate rows are counted in ``copies``."""
        return net_requirements(
            *self._sides(with_descriptions=True), self.horizons, self.workload
        )

    @cached_property
    def netting(self) -> DataFrame:
        """Netting rows for aggregation: like ``detail``, but without shuffling descriptions."""
        inputs = self._sides(with_descriptions=False)
        return net_requirements(*inputs, self.horizons, self.workload).drop(
            "mat_description"
        )

    @cached_property
    def kpis(self) -> DataFrame:
        """Units left to produce per line and snapshot date."""
        return self.kpis_of(self.netting).drop("netting_rows")

    @cached_property
    def curve(self) -> DataFrame:
        """Horizon KPIs in long format, one row per horizon. Suited to many horizons."""
        steps = horizon_steps(
            *self._sides(with_descriptions=False), self.horizons, self.workload
        )
        return horizon_curve(
            steps, self.tables.production_lines, self.calendar, self.horizons
        )

    @cached_property
    def pools(self) -> DataFrame:
        """Requirements netted against pre-aggregated supply, so each counts exactly once."""
        departments = self.tables.departments
        return consolidate_pools(
            self.needs, self.transit, self.shared_stock, departments, self.workload
        )

    @cached_property
    def allocation(self) -> DataFrame:
        """Each pool's supply allocated to its order items. Long queues are computed eagerly."""
        departments = self.tables.departments
        return allocate_supply(
            self.demand, self.transit, self.shared_stock, departments, self.workload
        )

    def workload_in_one_pass(self, orders: DataFrame) -> PartitioningPlan:
        """Build the ``workload`` for ``orders`` and the other exports with no extra count pass."""
        tables = self.tables
        safety_levels = replicate_across_snapshots(tables.safety_stock, self.calendar)
        inputs = [safety_levels, orders, tables.stock, tables.in_transit]
        return PartitioningPlan.of(
            *inputs, partitions=get_initial_partitions(tables.spark)
        )

    def condensed_netting(self, pre_aggregate: Step) -> DataFrame:
        """Apply ``pre_aggregate`` to the ``netting`` rows before the next shuffle."""
        return net_requirements(
            *self._sides(with_descriptions=False),
            self.horizons,
            self.workload,
            pre_aggregate,
        )

    def _sides(self, with_descriptions: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return requirements, transit and stock.

        The first two each block on a lookup, so they are built concurrently.
        """
        with ThreadPoolExecutor() as executor:
            transit_future = executor.submit(lambda: self.transit)
            requirements, stock = self.needs, self.shared_stock
        if not with_descriptions:
            requirements = requirements.withColumn(
                "mat_description", F.expr("string(NULL)")
            )
        return requirements, transit_future.result(), stock

    def kpis_of(self, netting: DataFrame) -> DataFrame:
        """Compute KPIs and row counts from precomputed netting rows."""
        return line_kpis(
            netting, self.tables.production_lines, self.calendar, self.horizons
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Enrich parsed orders with this plan's ERP items, sites and timetable."""
        tables = self.tables
        # A sort-merge join keeps an item's snapshots adjacent, so later shuffles compress well.
        order_items = tables.order_items.hint("merge")
        return prepare_orders(
            orders, order_items, tables.controller_sites, tables.route_legs
        )

    def resolve(self, orders: DataFrame) -> DataFrame:
        """Enrich orders like ``prepare``, but keep rejected rows with a ``drop_reason``."""
        tables = self.tables
        return resolve_orders(
            orders, tables.order_items, tables.controller_sites, tables.route_legs
        )
