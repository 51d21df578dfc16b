"""Builders for test input tables. All data is synthetic."""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import table_path

Rows = dict[str, list[dict]]

# Run date of the worked example (a Friday) and the five expected KPIs for its only line.
RUN_DAY = date(2026, 6, 26)
EXAMPLE_KPIS = (1065, 1028, 6, 24, 1024)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table. Omitted columns are null; ``source_row`` increases with gaps."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }

    def coerce(column: str, value):
        return (
            Decimal(str(value))
            if column in decimal_columns and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [
            {
                "source_row": 3 * index + 1,
                **{key: coerce(key, value) for key, value in row.items()},
            }
            for index, row in enumerate(rows)
        ],
        schema,
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, tables: Rows) -> str:
    """Write all input tables, empty unless given. Rows are stored out of ``source_row`` order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        shuffled = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(pa.array(shuffled, pa.int64())), table_path(str(folder), name)
        )
    return str(folder)


def item(number: int | str | None, position: int | str | None = 10) -> dict:
    """Build order keys. Integers are zero-padded to the ERP widths; strings are left unchanged."""
    return {
        "customer_order_number": (
            f"{number:010d}" if isinstance(number, int) else number
        ),
        "customer_order_position": (
            f"{position:06d}" if isinstance(position, int) else position
        ),
    }


def purchase_keys(number: str | None, position: str | None = "00010") -> dict:
    return {"purchase_order_number": number, "purchase_order_position": position}


def order_row(
    day: date, number, quantity="1", requested_date="30.06.2026", **overrides
) -> dict:
    return {
        "snapshot_date": day,
        "received_at": datetime.combine(day, time(4), UTC),
        "receiver": "R1",
        "mat_number": "800001",
        "mat_description": "CB4 cabinet",
        **item(number),
        "mrp_controller": "C10",
        "orders_quantity": quantity,
        "dispatch_date_original": requested_date,
        **overrides,
    }


def make_rows(name: str, *values: tuple) -> list[dict]:
    """Build rows from tuples in the table's column order, excluding ``source_row``."""
    columns = [column for column in SCHEMAS[name].names if column != "source_row"]
    return [dict(zip(columns, row, strict=True)) for row in values]


def erp_item(number: int, plant: str, indicator: str = "") -> dict:
    return item(number) | {
        "delivery_plant": plant,
        "special_stock_indicator": indicator,
    }


def stock_row(material: str, plant: str, location: str, quantity, **overrides) -> dict:
    (row,) = make_rows(
        "stock", (RUN_DAY, material, quantity, None, None, plant, location)
    )
    return row | overrides


def transit_row(
    material: str, plant: str, quantity, indicator: str | None, po_number: str
) -> dict:
    values = (
        RUN_DAY,
        "2750",
        material,
        plant,
        "2750",
        quantity,
        indicator,
        po_number,
        "00010",
    )
    return make_rows("in_transit", values)[0]


def make_example_tables() -> Rows:
    """Build inputs for one line on one day, small enough to verify the netting by hand."""
    return {
        "open_orders": [
            order_row(RUN_DAY, 1, "10", "30.06.2026"),
            order_row(RUN_DAY, 2, "1.000,5", "09.07.2026"),
            order_row(RUN_DAY, 3, "30", "07.07.2026"),
            order_row(
                RUN_DAY,
                4,
                "8",
                "06.07.2026",
                mat_number="800002",
                mat_description="CB7",
            ),
            order_row(RUN_DAY, 5, "abc", "29.06.2026"),
            order_row(RUN_DAY, 6, "4", "00.00.0000"),
            order_row(RUN_DAY, 7, "70", "29.06.2026", mrp_controller="X99"),
            order_row(RUN_DAY, 8, "80", "29.06.2026"),
            order_row(
                RUN_DAY,
                9,
                "90",
                "29.06.2026",
                mat_number="800004",
                mat_description="TD",
            ),
        ],
        "order_items": [
            *[erp_item(number, "2750") for number in (1, 2, 5, 6, 7, 9)],
            erp_item(3, "0420"),
            erp_item(4, "1630", "E"),
        ],
        "safety_stock": make_rows(
            "safety_stock",
            ("casework", "800001", "2750", "CB4 cabinet", "C10", 0, 20),
            ("casework", "800001", "0420", "CB4 cabinet", "C10", 0, 5),
            ("casework", "800003", "2750", "CB4 door", "C10", 0, 7),
            ("casework", "990001", "2750", "CB4 sample", "C10", 0, 100),
        ),
        "kanban": make_rows("kanban", ("800001", 2, 6, "CB4 cabinet")),
        "in_transit": [
            transit_row("800001", "0420", 6, None, "4700000001"),
            transit_row("800001", "0420", 4, None, "4700000002"),
            transit_row("800001", "0420", -3, None, "4700000003"),
            transit_row("800002", "1630", 3, "E", "4700000004"),
        ],
        "po_assignments": [purchase_keys("4700000004") | item(4)],
        "stock": [
            stock_row("800001", "2750", "0011", 5),
            stock_row("800001", "2750", "0012", 3),
            stock_row("800001", "2750", "0001", 500),
            stock_row("800001", "0420", "0011", 2),
            stock_row("800003", "2750", "FGA", 50),
            stock_row("800002", "2750", "0011", 1, **item("4", "10")),
        ],
        "controller_sites": make_rows("controller_sites", ("C10", "2750")),
        "route_legs": make_rows(
            "route_legs", ("2750", "0420", 3, 1), ("2750", "1630", 4, 3)
        ),
        "production_lines": make_rows(
            "production_lines", ("CAB1", "casework", ["C10", "C11"], ["CB4", "CB7"])
        ),
        "departments": make_rows(
            "departments", ("casework", ["0011", "0012", "FGA"], "2750", "0420")
        ),
    }


def make_edge_case_tables(seed: int) -> Rows:
    """Generate random tables with few distinct keys, so nulls, duplicates and bad text overlap."""
    rng = random.Random(seed)

    def pick(typical: list, edge_cases: list = (None,)):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    days = [date(2026, 6, day) for day in (5, 8, 12, 13, 15, 17, 21, 22, 26)]
    unroutable_day = days[2]

    def pick_material():
        return pick(
            ["800001", "800001", "0042", "é7", "990001", "📦"], [None, "", "42", "42.0"]
        )

    def pick_plant():
        return pick(["2750", "0420", "1630", "3880"], [None, "", "420"])

    def pick_quantity():
        return pick([1, 2, 2, 5, 40, 0.125, 17.5], [None, 0, -3, -60])

    def pick_controller():
        return pick(["C10", "C10", "C11", "T10"], [None, "c10", "X99", "T95"])

    def pick_description():
        edge_cases = [None, "", "cb4", " CB4", "SXH"]
        edge_cases += ['CB4; "oak"\\', "CB4\r\nend\r", "CB4 _x0041_ <&>\x01 "]
        return pick(
            ["CB4 a", "CB4 b", "CB9", "KIT_CB", "S.H 1", "ÖPN", "CB4 \n"], edge_cases
        )

    def pick_quantity_text():
        edge_cases = [
            None,
            "",
            "abc",
            "5-",
            "-4",
            "0",
            "1 234",
            "nan",
            "1,2,3",
            "1.000.000.000.000.000",
        ]
        return pick(
            ["1", "5", "5,000", "1.234,5", " 7,25\t", "+3", ",75", "2e1", "0,0005"],
            edge_cases,
        )

    def pick_requested_date(day: date):
        requested = day + timedelta(
            rng.choice([-40, -8, -1, 0, 1, 3, 4, 6, 7, 13, 14, 20, 33])
        )
        typical = [
            f"{requested:%d.%m.%Y}",
            f"{requested.day}/{requested.month}/{requested.year}",
            str(requested),
        ]
        edge_cases = [
            None,
            "",
            "31.02.2026",
            "03.07.26",
            "3.7-2026",
            " 03.07.2026",
            "03.07.2026\n",
        ]
        return pick([*typical, "03-07-2026", "03.07.2026"], edge_cases)

    def pick_order_keys():
        return item(rng.randint(1, 14), rng.choice([10, 20, 30]))

    sentinel_keys = item("general_stock_position", "general_stock_position")
    unroutable_items = [item(90), item(91), item(92)]
    orders = []
    for _ in range(900):
        day = rng.choice(days)
        edge_case_keys = [
            item(None),
            item(1, None),
            item("3", "10"),
            item("", ""),
            sentinel_keys,
        ]
        keys = pick([pick_order_keys()], edge_case_keys)
        delay = timedelta(hours=pick([0, 19], [20, 70]))
        row = order_row(
            day, None, pick_quantity_text(), pick_requested_date(day), **keys
        ) | {
            "receiver": pick(["R1", "R2", "R3"], [None, ""]),
            "mat_number": pick_material(),
            "mat_description": pick_description(),
            "mrp_controller": pick_controller(),
        }
        orders += [row | {"received_at": row["received_at"] + delay}] * pick(
            [1], [2, 3]
        )
    orders += [order_row(unroutable_day, None, **keys) for keys in unroutable_items]
    orders += [order_row(day, 20, "4") for day in days if day != days[4]]

    def pick_reservation_keys():
        keys = item(str(rng.randint(1, 16)), rng.choice(["10", "20", "000030"]))
        edge_cases = [item("", ""), item("2", None), sentinel_keys]
        return pick([item(None, None), item(None, "0"), keys], edge_cases)

    def pick_purchase_keys():
        return purchase_keys(
            f"47{rng.randint(1, 25):08d}", rng.choice(["00010", "00020"])
        )

    def pick_raw_record():
        fields = [
            *pick_order_keys().values(),
            pick(["2750", "0420"], [""]),
            rng.choice(["", "E"]),
        ]
        pads = ["", " ", "\t", "\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
        padded = [
            rng.choice(pads) + field + rng.choice(pads) for field in [*fields, "x y"]
        ]
        return pick(
            ["§".join(padded[: pick([4], [1, 2, 3, 5])])], [None, "", " ", "§§§"]
        )

    start = datetime(2026, 5, 31, 22, tzinfo=UTC)
    table_names = ["order_items", "order_items", "order_requirements", "po_assignments"]
    return {
        "open_orders": orders,
        "stock": [
            {
                "snapshot_date": pick(
                    [day for day in days if day != days[1]], [date(2026, 6, 7)]
                ),
                "mat_number": pick_material(),
                "stock_quantity": pick_quantity(),
                **pick_reservation_keys(),
                "delivery_plant": pick_plant(),
                "storage_location": pick(
                    ["0011", "0012", "FGA", "0015"], [None, "11", "0090"]
                ),
            }
            for _ in range(1500)
        ]
        + [
            {
                "snapshot_date": day,
                "mat_number": f"slow{number}",
                "stock_quantity": rng.choice([-1, 0, 3, 3, 3, 3, 4]),
                "delivery_plant": "2750",
            }
            for number in range(80)
            for day in days[-4:]
            if rng.random() < 0.7
        ],
        "in_transit": [
            {
                "snapshot_date": pick(days, [date(2026, 6, 24)]),
                "export_site": pick(["2750", "0420"], ["", "1630"]),
                "mat_number": pick_material(),
                "plant": pick_plant(),
                "supplying_plant": pick_plant(),
                "transit_quantity": pick_quantity(),
                "special_stock_indicator": pick(["E", "E", None], ["e", "Q", ""]),
                **pick(
                    [pick_purchase_keys()],
                    [
                        purchase_keys(None),
                        purchase_keys("4700000001", "10"),
                        purchase_keys(""),
                    ],
                ),
            }
            for _ in range(1200)
        ],
        "safety_stock": [
            {
                "department": pick(
                    ["casework", "casework", "fit.tings/2"], ["loose", "20260101"]
                ),
                "mat_number": pick_material(),
                "plant": pick_plant(),
                "mat_description": pick_description(),
                "mrp_controller": pick_controller(),
                "stock_quantity": pick_quantity(),
                "safety_stock": rng.choice([pick_quantity(), pick_quantity(), None]),
            }
            for _ in range(120)
        ],
        "kanban": [
            {
                "mat_number": pick_material(),
                "num_of_containers": pick_quantity(),
                "container_capacity": pick_quantity(),
            }
            for _ in range(16)
        ]
        + [{}],
        "order_items": [
            {
                **keys,
                "delivery_plant": rng.choice(["2750", "0420", "1630", "3880"]),
                "special_stock_indicator": pick(["", "E"], ["e", "Q", "general_stock"]),
            }
            for keys in [
                sentinel_keys,
                item(20),
                *[pick_order_keys() for _ in range(700)],
            ]
            if keys != item(14, 30)
        ]
        + [
            {**keys, "delivery_plant": plant, "special_stock_indicator": ""}
            for keys, plant in zip(unroutable_items, ["", "6210", "5140"])
        ],
        "po_assignments": [
            pick([pick_purchase_keys()], [purchase_keys("")])
            | pick([pick_order_keys()], [item("", ""), item(4, "")])
            for _ in range(70)
        ]
        * 2
        + [
            purchase_keys(f"{100 + link // 2:010d}") | item(100 + (link + 1) // 2)
            for link in range(40)
        ],
        "erp_records": [
            {
                "pulled_at": start + timedelta(minutes=30 * rng.randint(0, 12)),
                "table_name": pick(table_names, ["other"]),
                "raw_record": pick_raw_record(),
            }
            for _ in range(500)
        ],
        "controller_sites": make_rows(
            "controller_sites",
            ("C10", "2750"),
            ("C11", "2750"),
            ("T10", "0420"),
            ("T95", "0420"),
        ),
        "route_legs": make_rows(
            "route_legs",
            *[
                (origin, destination, rng.randint(0, 6), rng.randint(0, 6))
                for origin in ("2750", "0420", "1630")
                for destination in ("2750", "0420", "1630", "3880", "3880")
            ],
            ("3880", "5140", 2, 2),
            ("3880", "5140", 2, 2),
            ("5140", "6210", 6, 0),
        ),
        "production_lines": make_rows(
            "production_lines",
            (
                "CAB1",
                "casework",
                ["C10", None, "C10", "C11"],
                ["CB4", "CB", "CB", None, "KIT_"],
            ),
            ("007", "casework", ["C11", "T10"], ["CB4", "S.H", "ÖPN"]),
            ("a/b=c", "fit.tings/2", ["T10", "C10"], [""]),
            ("", "loose", ["C10"], ["CB9"]),
            ("IDLE", "fit.tings/2", [], []),
        ),
        "departments": make_rows(
            "departments",
            ("casework", ["0011", "0011", None, "FGA"], "2750", None),
            ("fit.tings/2", ["0011", "0012", "0015"], "0420", "0420"),
            ("spare", [], "9999", "2750"),
        ),
    }
