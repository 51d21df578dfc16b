"""Tests for model accuracy on held-out or synthetic data and for temporal data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shortfall import ProductionPlan, Tables
from shortfall.models.anomalies import detect_order_anomalies
from shortfall.models.date_slip import predict_date_slip
from shortfall.models.demand_forecast import forecast_material_demand
from shortfall.models.safety_levels import recommend_levels, recommend_safety_levels
from shortfall.models.segments import segment_materials
from shortfall.models.transit_days import fit_transit_medians, predict_transit_days
from shortfall.operators.snapshots import get_snapshot_dates
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import table_path
from shortfall.statements import load_statement
from shortfall.vocabulary import ORDER_KEYS, PURCHASE_KEYS
from tests.builders import (
    RUN_DAY,
    erp_item,
    make_dataframe,
    order_row,
    stock_row,
    transit_row,
    make_example_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_sql

FIRST_DAY = date(2026, 6, 1)

# (model, prediction column, valid prediction range, reference SQL for the remaining columns)
MODELS = [
    (predict_date_slip, "slip_probability", (0, 1), "new_item_outcomes"),
    (predict_transit_days, "predicted_days", (1, 365), "finished_trips"),
    (forecast_material_demand, "forecast_quantity", (0, 1e9), "weekly_new_orders"),
    (segment_materials, "segment", (0, 4), "ordering_behaviour"),
]


def read_rows(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(table_path(data_dir, name)).to_pylist() for name in SCHEMAS
    }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "example_dir"])
@pytest.mark.parametrize(("model", "learned", "bounds", "facts"), MODELS)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    spark, request, tables, model, learned, bounds, facts
):
    data_dir = request.getfixturevalue(tables)
    result = model(spark, data_dir)
    assert_matches_sql(result.drop(learned), load_statement(facts), data_dir)
    assert all(
        bounds[0] <= value <= bounds[1] for (value,) in result.select(learned).collect()
    )


def test_date_slip_auc_and_calibration_on_held_out_items(spark, medium_dir):
    scored = predict_date_slip(spark, medium_dir).dropna().toPandas()
    positives, negatives = (
        scored.slip_probability[scored.postponed == label] for label in (True, False)
    )
    auc = np.mean(positives.to_numpy()[:, None] > negatives.to_numpy())
    assert auc > 0.65
    assert scored.slip_probability.mean() == pytest.approx(
        scored.postponed.mean(), rel=0.3
    )


def test_transit_predictions_beat_constant_baseline_on_held_out_trips(
    spark, medium_dir
):
    trips = predict_transit_days(spark, medium_dir).toPandas()
    baseline_mae = (trips.dwell_days - trips.dwell_days.median()).abs().mean()
    assert (trips.dwell_days - trips.predicted_days).abs().mean() < 0.7 * baseline_mae


def test_censored_trips_increase_median_transit_time(spark):
    # Two trips took 2 days, one took 5, and two are still in transit after 6 (right-censored).
    trips = [(1, 2), (1, 2), (1, 5), (3, 6), (3, 6), (0, 1)]
    rows = [
        transit_row("M", "0420", 1, None, str(trip_id))
        | {"snapshot_date": FIRST_DAY + timedelta(days=start + day)}
        for trip_id, (start, duration) in enumerate(trips)
        for day in range(duration)
    ]
    overall = (
        fit_transit_medians(make_dataframe(spark, "in_transit", rows))
        .where("keys_used = 0")
        .first()
    )
    assert (overall.trips, overall.median_days) == (5, 5)


def test_forecast_beats_last_week_and_zero_baselines(spark, medium_dir):
    weeks = (
        forecast_material_demand(spark, medium_dir)
        .drop("mat_number")
        .toPandas()
        .astype(float)
    )

    def abs_error(predicted) -> float:
        return (weeks.actual_quantity - predicted).abs().sum()

    assert abs_error(weeks.forecast_quantity) < 0.9 * min(
        abs_error(weeks.last_week_quantity), abs_error(0)
    )


@pytest.mark.parametrize(
    ("model", "key", "learned", "last_kept"),
    [
        (predict_date_slip, ORDER_KEYS, "slip_probability", date(2026, 6, 17)),
        (predict_transit_days, PURCHASE_KEYS, "predicted_days", date(2026, 6, 22)),
        (
            forecast_material_demand,
            ["mat_number"],
            "forecast_quantity",
            date(2026, 6, 21),
        ),
    ],
)
def test_future_snapshots_do_not_leak_into_predictions(
    spark, tmp_path, small_dir, model, key, learned, last_kept
):
    tables = read_rows(small_dir)
    for name in ("open_orders", "in_transit"):
        tables[name] = [
            row for row in tables[name] if row["snapshot_date"] <= last_kept
        ]
    full, truncated = (
        {
            row[:-1]: row[-1]
            for row in model(spark, data_dir).select(*key, learned).collect()
        }
        for data_dir in (small_dir, write_tables(tmp_path, tables))
    )
    common_keys = full.keys() & truncated.keys()
    assert common_keys
    assert [truncated[k] for k in common_keys] == pytest.approx(
        [full[k] for k in common_keys], 1e-4
    )


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    materials = segment_materials(spark, medium_dir).toPandas()
    features = pd.concat(
        [np.log1p(materials[["item_count", "mean_quantity"]]), materials.special_share],
        axis=1,
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(materials.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.item_count.is_monotonic_increasing
    )
    assert np.mean(distances.argmin(axis=1) == materials.segment) >= 0.95
    assert (
        distances[materials.index, materials.segment].sum()
        <= 0.6 * (features**2).sum().sum()
    )


def test_detects_injected_anomalies_with_few_false_positives(spark, tmp_path):
    rng = random.Random(9)
    # Synthetic orders: quantities vary 100x across materials, and one receiver orders in bulk.
    orders, injected = [], {}
    for order_number in range(3_000):
        material = rng.randrange(30)
        receiver = rng.randrange(10)
        size = (
            10 ** (material % 3)
            * (20 if receiver == 0 else 1)
            * rng.lognormvariate(1, 0.5)
        )
        if order_number % 100 < 2:
            factor, injected[order_number] = [(100, "too_large"), (0.01, "too_small")][
                order_number % 100
            ]
            size *= factor
        quantity = f"{size:.3f}".replace(".", ",")
        overrides = {
            "mat_number": f"M{material}",
            "receiver": f"R{receiver}" if receiver < 9 else None,
        }
        orders.append(order_row(RUN_DAY, order_number, quantity, **overrides))
    for order_number, (quantity, requested_date, reason) in enumerate(
        [
            ("12 PC", "30.06.2026", "unreadable_quantity"),
            ("-3", "30.06.2026", "negative_quantity"),
            ("3", "31.12.2099", "far_off_date"),
            ("3", "31.02.2026", "unreadable_date"),
            ("3", None, "unreadable_date"),
        ],
        start=5_000,
    ):
        orders.append(
            order_row(RUN_DAY, order_number, quantity, requested_date, mat_number="M0")
        )
        injected[order_number] = reason
    # An anomaly that is exported repeatedly must not shift the baseline and appear normal.
    orders += [orders[0]] * 1_500

    anomalies_df = detect_order_anomalies(
        spark, write_tables(tmp_path, {"open_orders": orders})
    )
    detected = {
        int(row.customer_order_number): row.reason for row in anomalies_df.collect()
    }
    assert injected.items() <= detected.items() and len(detected) <= len(injected) + 3


def test_recommended_levels_meet_service_targets_on_held_out_demand(spark, tmp_path):
    rng = np.random.default_rng(1)
    num_days = 60
    num_materials = 20
    tables = make_example_tables() | {
        name: [] for name in ("open_orders", "order_items", "stock")
    }

    def sample_daily_orders(material: int) -> list[int]:
        return rng.integers(1, 5 + material, rng.poisson(3)).tolist()

    for material in range(num_materials):
        for day in (FIRST_DAY + timedelta(days=offset) for offset in range(num_days)):
            # Even-numbered materials never run short; odd-numbered ones are always out of stock.
            stock = stock_row(
                f"M{material}", "2750", "0011", 1_000 * (1 - material % 2)
            )
            tables["stock"].append(stock | {"snapshot_date": day})
            for quantity in sample_daily_orders(material):
                order_number = len(tables["open_orders"])
                tables["order_items"].append(erp_item(order_number, "2750"))
                tables["open_orders"].append(
                    order_row(
                        day,
                        order_number,
                        str(quantity),
                        str(day),
                        mat_number=f"M{material}",
                    )
                )
    result = recommend_safety_levels(spark, write_tables(tmp_path, tables), (0.8, 0.98))
    levels = {
        row.mat_number: row for row in result.where("delivery_plant = '2750'").collect()
    }

    def simulate_service_level(material: int) -> float:
        row = levels[f"M{material}"]
        reorder_point = row.daily_demand * row.lead_days + float(row.recommended_level)
        demands = [
            sum(sum(sample_daily_orders(material)) for _ in range(3))
            for _ in range(500)
        ]
        return np.mean(np.array(demands) <= reorder_point)

    assert (
        0.75
        <= np.mean([simulate_service_level(i) for i in range(0, num_materials, 2)])
        <= 0.85
    )
    assert (
        np.mean([simulate_service_level(i) for i in range(1, num_materials, 2)]) > 0.94
    )
    assert (levels["800003"].current_level, levels["800003"].change) == (7, -7)


def test_recommended_levels_beat_current_levels_in_backtest(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    cutoff = date(2026, 6, 15)
    train_dates = [
        day for day in get_snapshot_dates(tables.open_orders) if day <= cutoff
    ]
    levels = recommend_levels(
        ProductionPlan(tables, [3], train_dates), (0.90, 0.98), 3.0
    ).toPandas()
    sql = f"""
        SELECT mat_number, delivery_plant, orders_quantity::DOUBLE AS ordered,
            snapshot_date - DATE '{cutoff}' AS days_later
        FROM ({load_statement("prepare_open_orders")})
        WHERE special_stock_indicator = 'general_stock' AND orders_quantity > 0
        QUALIFY days_later > 0
            AND snapshot_date = min(snapshot_date) OVER (PARTITION BY {", ".join(ORDER_KEYS)})"""
    join_keys = ["mat_number", "delivery_plant"]
    holdout = levels.merge(run_sql(sql, medium_dir).to_pandas())
    lead_time_demand = (
        holdout[holdout.days_later <= holdout.lead_days.round()]
        .groupby(join_keys)
        .ordered.sum()
    )
    actual_demand = levels.join(lead_time_demand, on=join_keys).ordered.fillna(0)
    residual = actual_demand - levels.daily_demand * levels.lead_days

    recommended = levels.recommended_level.astype(float)
    current = levels.current_level.astype(float).fillna(0)
    scaled_current = current * recommended.sum() / current.sum()
    assert 0.90 <= np.mean(residual <= recommended) <= 0.98
    assert (residual - recommended).clip(0).sum() < (residual - scaled_current).clip(
        0
    ).sum()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "example_dir"])
def test_safety_level_and_anomaly_outputs_are_valid_on_each_dataset(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    levels = recommend_safety_levels(spark, data_dir).collect()
    assert len({row[:2] for row in levels}) == len(levels) > 0
    assert all(
        row.recommended_level >= 0 and 0 <= row.short_share <= 1 for row in levels
    )
    assert (
        detect_order_anomalies(spark, data_dir)
        .where("reason = 'unreadable_quantity'")
        .count()
    )


def test_safety_levels_exclude_non_stocked_materials(spark, tmp_path):
    tables = make_example_tables()
    tables["open_orders"].append(order_row(RUN_DAY, 10, "50", mat_number="990001"))
    tables["order_items"].append(erp_item(10, "2750"))
    levels = recommend_safety_levels(spark, write_tables(tmp_path, tables)).collect()
    assert {row[:2] for row in levels} == {
        ("800001", "0420"),
        ("800001", "2750"),
        ("800003", "2750"),
        ("800004", "2750"),
    }
