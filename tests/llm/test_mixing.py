import math
import random
from collections import Counter

import pytest

from shortfall.llm.mixing import mix, assign_cyclic_weights, with_copies
from shortfall.llm.queries import source_mix
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    split_words,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def reference_capped_targets(sizes):
    """Allocate targets by weight, redistributing the excess until no source exceeds its cap."""
    sorted_sources = [source for (source,) in sort_rows((source,) for source in sizes)]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_capped_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        expected_copies = row.target / max(row.source_size, 1)
        assert (
            math.floor(expected_copies)
            <= row.copies
            <= min(3, math.ceil(expected_copies))
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_sample_sources_are_within_one_document_of_target_size(
    spark, small_dir, sample_rows
):
    plan_rows = source_mix(spark, small_dir).collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in sample_rows]
    assert sort_rows(row[:2] for row in plan_rows) == sort_rows(sizes)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_meets_targets(plan_rows)


def test_mix_of_skewed_and_capped_sources_is_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900 + ["Z"] * 5 + ["é"] * 60 + ["\uffff"] * 200 + ["😀", None] * 40
    )
    rows = [(i, "w " * rng.randrange(40), source) for i, source in enumerate(sources)]
    docs_df = table(spark, [*rows, (-1, "", "empty")], SCHEMA)
    baseline_rows = with_copies(
        docs_df, assign_cyclic_weights(docs_df, [5, 2, 1])
    ).collect()
    assert_meets_targets(baseline_rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_rows = with_copies(
        docs_df.repartition(7), assign_cyclic_weights(docs_df, [5, 2, 1])
    ).collect()
    assert sort_rows(baseline_rows) == sort_rows(repartitioned_rows)


def test_edge_cases_are_emitted_unchanged_with_planned_copy_counts(spark):
    rows = [
        (*row, [None, "a", "unweighted"][i % 3])
        for i, row in enumerate(make_edge_case_documents() * 2)
    ]
    docs_df = with_clashing_columns(table(spark, rows, SCHEMA))
    weights_df = table(
        spark, [(None, 1), ("a", 1), ("absent", 9)], "source string, weight double"
    )
    plan_df = with_copies(docs_df, weights_df)
    mixed_df = mix(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns
    assert plan_df.columns == [*docs_df.columns, "source_size"]
    plan_rows = plan_df.collect()
    mixed_rows = mixed_df.collect()
    assert sort_rows(row[:3] for row in plan_rows) == sort_rows(rows)
    assert not any(row.copies for row in plan_rows if row.source == "unweighted")
    expected = [row[:3] for row in plan_rows for _ in range(row.copies)]
    assert sort_rows(row[:3] for row in mixed_rows) == sort_rows(expected)
    assert {value for row in mixed_rows for value in row[3:]} == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SCHEMA)
    assert mix(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []
