"""Test column expressions against hand-computed cases and plain Python. Edge cases are synthetic."""

import re
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortfall.functions.dates import utc_date, week_start, working_day_cutoff
from shortfall.functions.text import (
    parse_day_first_date,
    default_if_blank,
    parse_locale_number,
    strip,
    zero_pad,
)


def apply(spark, column, values, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(column).toArrow().column(0).to_pylist()


def assert_cases(spark, column, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column, list(cases)))) == cases


def test_parse_locale_number(spark):
    valid_inputs = {
        "1.234,5": "1234.5",
        "1.5": "15",
        "-3,5": "-3.5",
        " \t7,25\r\n": "7.25",
        ",75": "0.75",
        "5,": "5",
        "+6": "6",
        "1e3": "1000",
        "2,5E-2": "0.025",
        "0,0005": "0.001",
        "-0,0005": "-0.001",
        "0,00049": "0",
        "0e99": "0",
        "1e-99999999": "0",
        "0" * 60 + "7": "7",
        "999.999.999.999.999,999": "999999999999999.999",
    }
    invalid_inputs = [
        *(
            "5-",
            "1 234",
            "1,2,3",
            "abc",
            "nan",
            "inf",
            "",
            ".",
            ",",
            "1e",
            "1d",
            "0x10",
            None,
        ),
        *("1e15", "1e99999999999", "999999999999999,9995", "\x005"),
        *("\N{ARABIC-INDIC DIGIT FIVE}", "\N{NO-BREAK SPACE}5"),
    ]
    cases = {text: Decimal(number) for text, number in valid_inputs.items()}
    assert_cases(
        spark, parse_locale_number("value"), cases | dict.fromkeys(invalid_inputs)
    )


def read_number(text: str) -> Decimal | None:
    normalized = text.replace(".", "").replace(",", ".").strip()
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", normalized)
        or abs(float(normalized)) >= 1e15
    ):
        return None
    return Decimal(normalized).quantize(Decimal("0.001"), ROUND_HALF_UP)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123455.,,-+e ", max_size=7), min_size=100, max_size=200))
def test_parse_locale_number_matches_python(spark, texts):
    assert apply(spark, parse_locale_number("value"), texts) == list(
        map(read_number, texts)
    )


def test_parse_day_first_date(spark):
    valid_inputs = ["03.07.2026", "3.7.2026", "03/7/2026", "3-07-2026", "2026-07-03"]
    invalid_inputs = [
        *(
            "31.02.2026",
            "29.02.2026",
            "00.00.0000",
            "01.01.0000",
            "03.13.2026",
            "003.07.2026",
        ),
        *(
            "03.07.26",
            "03.07.20260",
            "03.07-2026",
            "2026-7-3",
            "2026/07/03",
            "wk 28",
            "",
            None,
        ),
        *("03.07.2026 10:00", "2026-07-03T10:00", " 03.07.2026", "03.07.2026\n"),
    ]
    cases = dict.fromkeys(valid_inputs, date(2026, 7, 3)) | {
        "29.2.2028": date(2028, 2, 29)
    }
    assert_cases(
        spark, parse_day_first_date("value"), cases | dict.fromkeys(invalid_inputs)
    )


def test_extra_date_formats_are_tried_after_defaults(spark):
    cases = dict.fromkeys(["03/07/2026", "03.07.2026 10:00"], date(2026, 7, 3))
    parsed = parse_day_first_date("value", ["dd.MM.yyyy HH:mm", "MM/dd/yyyy"])
    assert_cases(
        spark, parsed, cases | {"07/31/2026": date(2026, 7, 31), "wk 28": None}
    )


def test_zero_pad_never_truncates(spark):
    cases = {
        "4": "000004",
        "": "000000",
        " é": "0000 é",
        "1234567": "1234567",
        None: None,
    }
    assert_cases(spark, zero_pad("value", 6), cases)


def test_default_if_blank_replaces_empty_and_null_values(spark):
    assert_cases(
        spark,
        default_if_blank("value", "it's"),
        {"": "it's", None: "it's", " ": " ", "E": "E"},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - separators
    cases = {f"{space}a{space}b{space}{space}": f"a{space}b" for space in spaces}
    unchanged = "\N{ZERO WIDTH SPACE}0"
    assert_cases(
        spark, strip("value"), cases | {unchanged: unchanged, " ": "", None: None}
    )


def test_working_day_cutoff_matches_numpy(spark):
    days = [date(2026, 6, 22) + timedelta(days=offset) for offset in range(14)]
    horizons = range(41)
    cutoffs = F.array(
        *[F.expr(working_day_cutoff("value", horizon)) for horizon in horizons]
    )
    assert apply(spark, cutoffs, days, pa.date32()) == [
        [
            day + timedelta(days=1),
            *np.busday_offset(day, horizons[1:], roll="backward").tolist(),
        ]
        for day in days
    ]


def test_weeks_start_on_monday(spark):
    days = [date(2026, 6, 21), date(2026, 6, 22)]
    assert apply(spark, week_start("value"), days, pa.date32()) == [
        date(2026, 6, 15),
        days[1],
    ]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        datetime(2026, 6, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 22, 1, tzinfo=UTC),
    ]
    data_type = pa.timestamp("us", "UTC")
    assert apply(spark, utc_date("value"), timestamps, data_type) == [
        ts.date() for ts in timestamps
    ]
