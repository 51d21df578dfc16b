"""Tests for loading settings from a TOML file. The production lines and routes are synthetic."""

import pytest

from shortfall import ProductionPlan, Tables
from shortfall.sources.settings import read_settings
from tests.builders import RUN_DAY
from tests.comparing import to_sorted_tuples

LINE = """
[[production_lines]]
line = "{line}"
department = "casework"
controllers = ["C10", "C11"]
prefixes = "{prefix}"
"""
ROUTE_LEG_TEMPLATE = """
[[route_legs]]
production_site = "2750"
delivery_plant = {plant}
ship_day = {day}
arrival_day = 1
"""


def parse_settings_text(tmp_path, text: str) -> dict:
    path = tmp_path / "settings.toml"
    path.write_text(text, encoding="utf-8")
    return read_settings(str(path))


def test_settings_file_overrides_only_specified_tables(spark, tmp_path, example_dir):
    text = LINE.format(line="STOCKED", prefix="CB4") + LINE.format(
        line="CUSTOM", prefix="CB7"
    )
    tables = Tables(spark, example_dir).with_settings(
        **parse_settings_text(tmp_path, text)
    )
    assert to_sorted_tuples(ProductionPlan(tables).kpis) == [
        (RUN_DAY, "casework", "CUSTOM", 4, 4, 4, 4, 4),
        (RUN_DAY, "casework", "STOCKED", 1061, 1024, 2, 20, 1020),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[[stock]]", "not a settings table"),
        (
            '[[departments]]\ndepartment = "paint"',
            "lacks storage_locations, transit_site",
        ),
        (LINE.format(line="A", prefix="B") + "colour = 1", "no column colour"),
        (LINE.format(line="A", prefix="B") * 2, "defines A more than once"),
        (ROUTE_LEG_TEMPLATE.format(plant='"0420"', day=7), "weekday"),
        (ROUTE_LEG_TEMPLATE.format(plant=420, day=0), "text in quotes"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_settings_text(tmp_path, text)
