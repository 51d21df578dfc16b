import random

import numpy as np
import pytest
import xxhash

from shortfall.llm.queries import simhash_groups
from shortfall.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
    table,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.int64)
    within_distance = (
        np.bitwise_count((bits[:, None] ^ bits).view(np.uint64)) <= max_distance
    )
    return bits[np.argwhere(np.triu(within_distance, 1))].tolist()


def brute_force(rows):
    doc_fingerprints = [
        (doc_id, to_signed_int64(fingerprint(text))) for doc_id, text in rows
    ]
    fingerprints = list({fp for _, fp in doc_fingerprints})
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def get_canonical_id(fp):
        return min(
            {i for i, other_fp in doc_fingerprints if other_fp in components[fp]}
            - {None},
            default=None,
        )

    return sort_rows(
        (doc_id, fp, get_canonical_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_sample_document_groups_match_brute_force(spark, small_dir, sample_rows):
    expected = [
        (i, f"{fp % 2**64:016x}", canonical_id)
        for i, fp, canonical_id in brute_force(sample_rows)
    ]
    assert sort_rows(simhash_groups(spark, small_dir).collect()) == expected


def test_large_near_duplicate_group_matches_brute_force(spark):
    words = generate_text(1, 300).split()
    rows = [
        (i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(150)
    ]
    rows.append((150, generate_text(2, 300)))
    expected = brute_force(rows)
    assert (
        1
        < len({canonical_id for *_, canonical_id in expected})
        < len({fp for _, fp, _ in expected})
    )
    assert (
        sort_rows(near_duplicate_groups(documents(spark, rows)).collect()) == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_size=4),
        SimHashConfig(max_distance=5, segment_bits=8, axis_groups=8),
        SimHashConfig(max_distance=1, segment_bits=4, axis_groups=2),
    ],
)
def test_spanning_edges_produce_same_components_as_all_pairs(spark, settings):
    rng, fingerprints = random.Random(1), set()
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(25):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    edges_df = find_spanning_edges(
        table(spark, [(fp,) for fp in fingerprints], "fingerprint long"), settings
    )
    expected = connected_components(
        fingerprints,
        find_near_duplicate_pairs(list(fingerprints), settings.max_distance),
    )
    assert connected_components(fingerprints, edges_df.collect()) == expected


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster_df = spark.range(2048).selectExpr("id AS fingerprint")
    edges = find_spanning_edges(cluster_df).collect()
    assert len(connected_components(range(2048), edges)[0]) == 2048
    assert len(edges) < len(find_near_duplicate_pairs(range(2048))) / 10


def test_edge_case_groups_match_brute_force(odd_docs):
    assert sort_rows(near_duplicate_groups(odd_docs).collect()) == brute_force(
        make_edge_case_documents()
    )


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = [
        doc_id for (doc_id,) in sort_rows(deduplicated_df.select("doc_id").collect())
    ]
    assert ids == [-3, 1, 4, 5, 6, 7, 7, 12, 13, 14, 2**40, None]


def test_texts_are_shuffled_once(odd_docs, as_if_large):
    plan = (
        drop_near_duplicates(odd_docs)._jdf.queryExecution().executedPlan().toString()
    )
    # One of the two exchanges keyed by document shuffles the group representatives.
    assert (
        sum("Exchange" in line and "(document" in line for line in plan.splitlines())
        == 2
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_rejects_too_few_axis_groups():
    with pytest.raises(ValueError, match="axis_groups"):
        SimHashConfig(max_distance=6)
