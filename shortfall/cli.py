"""Production planning on Spark: load exports, run netting, publish KPIs and run reports."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shortfall.catalog import discover_queries
from shortfall.jobs.backfill import backfill
from shortfall.jobs.daily import (
    MissingRoutesError,
    Outputs,
    run_all_departments,
    run_department,
)
from shortfall.jobs.ingest import (
    load_order_exports,
    load_workbook_exports,
    typed_order_table,
)
from shortfall.jobs.item_store import OrderItemStore
from shortfall.jobs.item_versions import ItemVersions
from shortfall.jobs.result_workbooks import (
    HISTORY_SHEET,
    import_history,
    write_detail_workbooks,
    write_history_workbooks,
)
from shortfall.session import build_session, single_machine_settings
from shortfall.sinks.detail import read_detail
from shortfall.sinks.history import create_history, history_schema, open_history
from shortfall.sources.schemas import DAILY_TABLES
from shortfall.sources.settings import read_settings
from shortfall.sources.tables import Tables
from shortfall.sources.workbooks import OWNER_COLUMNS, WORKBOOK_HEADERS, Export
from shortfall.streaming.erp import item_changes_job, record_quality_job
from shortfall.streaming.item_tracker import item_tracker_job
from shortfall.streaming.landing import stream_table
from shortfall.streaming.orders import (
    kpi_history_job,
    line_demand_job,
    order_intake_job,
)
from shortfall.streaming.reserved_stock import reserved_stock_job
from shortfall.vocabulary import DEFAULT_HORIZONS

log = logging.getLogger(__name__)

# Exit code for a run rejected because of missing routes.
EXIT_REJECTED = 3

# Job name -> (job factory, streamed tables, whether it also needs static lookup tables).
_STREAMING_JOBS = {
    "order-intake": (order_intake_job, ["open_orders"], True),
    "line-demand": (line_demand_job, ["open_orders"], True),
    "kpi-history": (kpi_history_job, ["open_orders"], True),
    "item-tracker": (item_tracker_job, ["open_orders"], False),
    "reserved-stock": (reserved_stock_job, ["open_orders", "stock"], False),
    "item-changes": (item_changes_job, ["erp_records"], False),
    "record-quality": (record_quality_job, ["erp_records"], False),
}

_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--settings": {
        "help": "TOML file with settings tables, rules and other sources of tables"
    },
    "--typed-orders": {
        "help": "table of loaded order exports, used in place of open_orders"
    },
    "--exports": {"required": True, "help": "folder of export files"},
    "--workbook": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("EXPORT", "FILE"),
        "help": "take this file of the exports folder as stock, in_transit, safety_stock or "
        "kanban; when loading, add the site or department, as in in_transit:0420",
    },
    "--department": {"required": True},
    "--date": {"type": date.fromisoformat, "help": "snapshot date, as YYYY-MM-DD"},
    "--horizons": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_HORIZONS,
        "metavar": "DAYS",
    },
    "--detail": {"required": True, "help": "folder of the netting detail"},
    "--history": {"required": True, "help": "folder of the KPI history"},
    "--workbooks": {"required": True, "help": "workbook, or folder of workbooks"},
    "--sheet": {"default": HISTORY_SHEET},
    "--date-heading": {"default": "RUN DATE", "help": "heading of the column of dates"},
    "--refusals": {"required": True, "help": "folder that records refused dates"},
    "--missing-routes": {
        "help": "folder for a refused run's missing routes, instead of the log"
    },
    "--retry-refused": {"action": "store_true", "help": "try refused dates again"},
    "--into": {"required": True, "help": "folder that the job writes to"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("PARAMETER", "VALUE"),
    },
    "--output": {
        "help": "new Parquet folder for the result; without it, rows are shown"
    },
}


def _build_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    tables = Tables(spark, options.tables)
    if options.settings is not None:
        tables = tables.with_settings(**read_settings(options.settings))
    if options.typed_orders is None:
        return tables
    orders = typed_order_table(spark, options.typed_orders)
    if not orders.exists():
        raise FileNotFoundError(f"There are no loaded orders at {orders.path}")
    return tables.replacing(open_orders=orders.read())


def _load_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load order exports into a typed table, for one date or all dates."""
    date_formats = _build_tables(spark, options).rules.further_date_formats
    load_order_exports(spark, options.exports, options.into, options.date, date_formats)


def _load_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load stock, transit, safety stock and kanban workbooks, for one date or all dates."""
    files_by_export = {}
    for label, files in _parse_workbook_args(options).items():
        kind, _, owner = label.partition(":")
        if bool(owner) != (kind in OWNER_COLUMNS):
            raise SystemExit(
                f"{label}: in_transit needs a site and safety_stock a department"
            )
        day = (options.date or date.today()) if kind in DAILY_TABLES else None
        files_by_export[Export(kind, day, owner or None)] = files
    load_workbook_exports(
        spark, options.exports, options.tables, options.date, files_by_export
    )


def _parse_workbook_args(options: argparse.Namespace) -> dict[str, list[str]]:
    files_by_label: dict[str, list[str]] = {}
    for label, file in options.workbook:
        if label.partition(":")[0] not in WORKBOOK_HEADERS:
            raise SystemExit(f"{label} is not one of {', '.join(WORKBOOK_HEADERS)}")
        files_by_label.setdefault(label, []).append(file)
    return files_by_label


def _create_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create an empty KPI history table."""
    create_history(spark, options.history, history_schema(options.horizons))


def _import_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import KPI rows from workbooks into the history table."""
    history = open_history(spark, options.history)
    import_history(history, options.workbooks, options.sheet, options.date_heading)


def _run_department(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish one department's KPIs directly from export files (default date: today)."""
    try:
        run_department(
            _build_tables(spark, options),
            options.department,
            options.date or date.today(),
            options.exports,
            Outputs(options.detail, options.history, options.missing_routes),
            options.horizons,
            {
                label.partition(":")[0]: files
                for label, files in _parse_workbook_args(options).items()
            },
        )
    except MissingRoutesError as error:
        log.error("%s", error)
        return EXIT_REJECTED
    return 0


def _run_all(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish all departments' KPIs from the input tables (default date: latest snapshot)."""
    outputs = Outputs(options.detail, options.history, options.missing_routes)
    run = run_all_departments(
        _build_tables(spark, options), outputs, options.date, options.horizons
    )
    return 0 if run.published else EXIT_REJECTED


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill all dates missing from the KPI history."""
    result = backfill(
        _build_tables(spark, options),
        options.history,
        options.refusals,
        options.horizons,
        retry_refused=options.retry_refused,
    )
    return EXIT_REJECTED if result.refused else 0


def _write_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the published detail and history as workbooks to a new directory."""
    history = open_history(spark, options.history).read()
    detail = read_detail(spark, options.detail, options.horizons)
    lines = _build_tables(spark, options).production_lines
    write_detail_workbooks(detail, lines, f"{options.into}/detail")
    write_history_workbooks(history, f"{options.into}/history")


def _merge_items(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert raw ERP records into the order item store."""
    tables = _build_tables(spark, options)
    store = OrderItemStore(
        spark, f"{options.into}/order_items", f"{options.into}/quarantine"
    )
    store.seed(tables.order_items)
    store.merge(tables.erp_records)


def _item_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the item versions table, or merge one snapshot date into it."""
    versions = ItemVersions(spark, options.into)
    orders = _build_tables(spark, options).open_orders
    if options.date is None:
        versions.build(orders)
    else:
        versions.merge(orders, options.date)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the files that have landed in the input tables since the last run."""
    job_factory, source_tables, needs_lookups = _STREAMING_JOBS[options.name]
    tables = _build_tables(spark, options)
    streams = [stream_table(spark, tables, table) for table in source_tables]
    job = job_factory(*streams, *([tables] if needs_lookups else []), options.into)
    if options.every is None:
        job.catch_up()
    else:
        job.start(processingTime=options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query by name; use 'list' to see the available queries."""
    query = discover_queries()[options.name]
    parameters = {
        name: _parse_query_argument(query, name, text) for name, text in options.set
    }
    result = query(spark, _build_tables(spark, options), **parameters)
    if options.output is None:
        result.show(50)
    else:
        result.write.parquet(options.output)


def _parse_query_argument(query: Callable, name: str, text: str) -> object:
    """Parse a value using the parameter's type annotation, so ``0420`` can remain a string."""
    annotation = inspect.get_annotations(query).get(name)
    if annotation is None:
        raise SystemExit(f"{query.__name__} has no parameter {name}")
    candidate_types = (annotation, *getattr(annotation, "__args__", ()))
    if date in candidate_types:
        return date.fromisoformat(text)
    if str in candidate_types and not text.startswith("[") and text != "None":
        return text
    return ast.literal_eval(text)


_COMMANDS = {
    "load-orders": (_load_orders, "--exports --into --date --settings"),
    "load-workbooks": (_load_workbooks, "--exports --tables --date --workbook"),
    "create-history": (_create_history, "--history --horizons"),
    "import-history": (_import_history, "--history --workbooks --sheet --date-heading"),
    "run-department": (
        _run_department,
        "--department --date --exports --workbook --tables --settings --detail --history "
        "--missing-routes --horizons",
    ),
    "run-all": (
        _run_all,
        "--date --tables --settings --typed-orders --detail --history --missing-routes --horizons",
    ),
    "backfill": (
        _backfill,
        "--tables --settings --typed-orders --history --refusals --retry-refused --horizons",
    ),
    "write-workbooks": (
        _write_workbooks,
        "--tables --settings --detail --history --horizons --into",
    ),
    "merge-items": (_merge_items, "--tables --settings --into"),
    "item-versions": (
        _item_versions,
        "--tables --settings --typed-orders --into --date",
    ),
    "stream": (_stream, "--tables --settings --into --every"),
    "query": (_query, "--tables --settings --typed-orders --set --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shortfall", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, on so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and say what each is for.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            handler=handler, tables=None, settings=None, typed_orders=None
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["stream"].add_argument("name", choices=_STREAMING_JOBS)
    subparsers.choices["query"].add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shortfall").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    settings = single_machine_settings(options.cores) if options.cores else None
    spark = SparkSession.getActiveSession() or build_session(options.command, settings)
    return options.handler(spark, options) or 0
