"""Tests comparing the generic operators with brute-force results on skewed synthetic data."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortfall.operators import baskets
from shortfall.operators.erp import decode_records
from shortfall.operators.graph import with_component
from shortfall.operators.ordered import with_previous_values, with_preceding_totals
from shortfall.operators.routes import compute_shortest_routes, lead_days_by_weekday
from shortfall.reports.coverage import match_surpluses
from tests.builders import make_dataframe, make_rows
from tests.comparing import to_sorted_tuples


def table(spark, names: str, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


@pytest.fixture(scope="module")
def grouped_rows():
    rng = random.Random(3)
    groups = ["hot"] * 12 + [None] * 4 + list("abcdefghijkz")
    return [
        (position, rng.choice(groups), rng.choice([None, -2, 1, 5, 9]))
        for position in rng.sample(range(2_000), 2_000)
    ]


@pytest.mark.parametrize("groups", [["team"], []])
def test_running_totals_carry_across_range_partitions(
    spark, as_if_large, grouped_rows, groups
):
    sums, counts, expected = Counter(), Counter(), []
    for position, team, value in sorted(grouped_rows):
        key = team if groups else None
        expected.append((position, team, value, sums[key], counts[key]))
        sums[key] += value or 0
        counts[key] += 1
    df = table(spark, "place team value", grouped_rows)
    result = with_preceding_totals(
        df, groups, [F.asc("place")], {"ahead": "value", "rank": "1"}
    )
    assert to_sorted_tuples(result) == expected


def test_previous_values_carry_across_range_partitions(
    spark, as_if_large, grouped_rows
):
    last_values, expected = {}, []
    for position, team, value in sorted(grouped_rows):
        expected.append((position, team, value, last_values.get(team)))
        last_values[team] = value or last_values.get(team)
    df = table(spark, "place team value", grouped_rows)
    assert (
        to_sorted_tuples(
            with_previous_values(df, ["team"], [F.asc("place")], {"old": "value"})
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(500)]
    edges += [(1_000, leaf) for leaf in range(1_000, 1_400)] * 2
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(300)
    ]
    components = {node: frozenset([node]) for node in range(2_600)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    labelled_df = with_component(spark.range(2_600), "id", table(spark, "a b", edges))
    actual = labelled_df.groupBy("component").agg(F.collect_list("id")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(components.values()))
    )


def test_long_chain_forms_single_component(spark):
    nodes_df = spark.range(100_000)
    labelled_df = with_component(
        nodes_df, "id", nodes_df.selectExpr("id AS a", "id + 1 AS b")
    )
    assert to_sorted_tuples(
        labelled_df.groupBy("component").count().select("count")
    ) == [(100_000,)]


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_match_brute_force(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", 7)
    rng = random.Random(min_baskets)
    basket_items = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 8])) for _ in range(150)
    ]
    basket_items += [rng.sample(range(60), size) for size in (60, 40, 40, 30)]
    item_counts = Counter(item for items in basket_items for item in items)
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )

    entries = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    assert to_sorted_tuples(
        baskets.find_frequent_pairs(table(spark, "basket item", entries), min_baskets)
    ) == [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_baskets
    ]


def test_frequent_pairs_avoid_self_join_of_oversized_basket(spark):
    # Enumerating all pairs in the largest basket would produce 20 billion rows.
    num_items = 200_000
    entries_df = spark.range(num_items).selectExpr(
        "explode(array(-1, id DIV 2 * 2, id DIV 2 * 2 + 1)) AS basket", "id AS item"
    )
    pairs_df = baskets.find_frequent_pairs(entries_df, 3)
    summary_df = pairs_df.groupBy(F.expr("item_b - item_a"), "baskets_both").count()
    assert to_sorted_tuples(summary_df) == [(1, 3, num_items // 2)]


def test_lead_days_for_route_with_week_long_leg(spark):
    legs_df = make_dataframe(
        spark, "route_legs", make_rows("route_legs", ("A", "B", 2, 2), ("A", "B", 4, 3))
    )
    assert [row[3] for row in to_sorted_tuples(lead_days_by_weekday(legs_df))] == [
        10,
        11,
        7,
        6,
        7,
        8,
        9,
    ]


def test_shortest_routes_match_brute_force(spark):
    rng = random.Random(8)
    legs = [
        (*rng.sample("ABCDEF", 2), rng.randrange(7), rng.randrange(7))
        for _ in range(16)
    ]
    candidates = defaultdict(list)

    def search_backwards(path: str, due_day: int, day: int) -> None:
        for origin, destination, ship_day, arrival_day in legs:
            if destination == path[0] and origin not in path:
                arrival = next(
                    d for d in range(day, day - 7, -1) if d % 7 == arrival_day
                )
                departure = next(
                    d for d in range(arrival - 1, -999, -1) if d % 7 == ship_day
                )
                candidates[origin, path[-1], due_day].append(
                    (due_day - departure, len(path))
                )
                search_backwards(origin + path, due_day, departure)

    for plant in "ABCDEF":
        for weekday in range(7):
            search_backwards(plant, weekday, weekday)
    routes_df = compute_shortest_routes(
        make_dataframe(spark, "route_legs", make_rows("route_legs", *legs))
    )
    assert to_sorted_tuples(routes_df) == sorted(
        (*key, *min(costs)) for key, costs in candidates.items()
    )


def test_transfers_match_greedy_allocation(spark):
    rng = random.Random(2)
    balances = {
        material: {plant: rng.randint(-6, 6) for plant in "ABCDEFG"}
        for material in range(80)
    }
    expected = []
    for material, balance in balances.items():
        remaining = dict(
            sorted(balance.items(), key=lambda entry: (-abs(entry[1]), entry[0]))
        )
        for destination in remaining:
            for source in remaining:
                if (quantity := min(-remaining[destination], remaining[source])) > 0:
                    remaining[destination] += quantity
                    remaining[source] -= quantity
                    expected.append((material, source, destination, Decimal(quantity)))

    rows = [
        (material, *entry)
        for material, balance in balances.items()
        for entry in balance.items()
    ]
    pools_df = table(spark, "mat_number delivery_plant balance", rows).selectExpr(
        "*",
        "1 AS snapshot_date",
        "'L' AS line",
        "10 AS stock_quantity",
        "0 AS transit_quantity",
        "0 AS safety_stock",
        "10 - balance AS orders_quantity",
        "greatest(-balance, 0) AS to_be_produced_gr_c",
    )
    assert to_sorted_tuples(
        match_surpluses(pools_df).drop("snapshot_date", "line")
    ) == sorted(expected)


def test_decode_records_splits_on_custom_delimiter_and_pads_or_truncates(spark):
    records = [
        {"table_name": "order_requirements", "raw_record": text}
        for text in ("a | b|c", "a", "a|b|c|d", None)
    ]
    decoded_df = decode_records(
        make_dataframe(spark, "erp_records", records), delimiter="|"
    )
    fields_df = decoded_df.orderBy("source_row").select(
        "customer_order_number", "customer_order_position", "special_stock_indicator"
    )
    assert fields_df.collect() == [
        ("a", "b", "c"),
        ("a", "", ""),
        ("a", "b", "c"),
        ("", "", ""),
    ]
