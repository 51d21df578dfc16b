import math
import re
from collections import Counter

import pytest
import regex
import xxhash

from shortfall.llm.quality import QualityRules, fit_log_ratios, with_quality
from shortfall.llm.queries import document_quality
from tests.llm.corpora import (
    assert_native,
    documents,
    sort_rows,
    make_edge_case_documents,
    physical_plan,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def measure(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def hash_to_buckets(text, n_buckets):
    tokens = [
        token.encode()
        for token in regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+", text)
    ]
    unigram_hashes = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    bigram_hashes = map(xxhash.xxh64_intdigest, tokens[1:], unigram_hashes)
    return [
        (h - (h >> 63 << 64)) % n_buckets for h in (*unigram_hashes, *bigram_hashes)
    ]


def test_sample_document_metrics_match_brute_force(spark, small_dir, sample_rows):
    quality_df = document_quality(spark, small_dir)
    assert sort_rows(quality_df.select(METRIC_COLUMNS).collect()) == sort_rows(
        measure(*r) for r in sample_rows
    )
    assert_native(quality_df)
    assert "Exchange" not in physical_plan(quality_df)


def test_edge_case_metrics_match_brute_force(odd_docs):
    quality_df = with_quality(odd_docs, fit_log_ratios(odd_docs, odd_docs))
    expected = [
        (*row, not row[-1], "theirs")
        for row in (measure(*r) for r in make_edge_case_documents())
    ]
    assert sort_rows(
        quality_df.select(*METRIC_COLUMNS, "kept", "record").collect()
    ) == sort_rows(expected)


def test_log_ratio_matches_reference_multinomial_models(spark):
    # The low-quality text is synthetic: prose with symbols appended to each word.
    clean_rows = [(i, generate_text(i, 200)) for i in range(60)]
    noisy_rows = [
        (i, generate_text(i, 200).replace(" ", "### ")) for i in range(60, 70)
    ]
    trusted_rows = clean_rows[:30]
    raw_rows = clean_rows + noisy_rows
    trusted_counts, raw_counts = (
        Counter(bucket for _, text in rows for bucket in hash_to_buckets(text, 1000))
        for rows in (trusted_rows, raw_rows)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def reference_log_ratio(text):
        ratios = [
            (trusted_counts[b] + 10) / (raw_counts[b] * scale + 10)
            for b in hash_to_buckets(text, 1000)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    model = fit_log_ratios(
        documents(spark, trusted_rows), documents(spark, raw_rows), buckets=1000
    )
    scored_rows = (
        with_quality(documents(spark, raw_rows), model).orderBy("doc_id").collect()
    )
    assert [row.log_ratio for row in scored_rows] == pytest.approx(
        [reference_log_ratio(text) for _, text in raw_rows]
    )
    assert [row.doc_id for row in scored_rows if row.kept] == list(range(60))


def test_thresholds_are_inclusive(spark):
    words = [f"w{i}" for i in range(45)]
    rows = [
        (1, " ".join([*words, "a b c d e"])),
        (2, " ".join([*words, "a b c d"])),
        (3, " ".join(words + words[:15])),
        (4, " ".join(words[:44] + words[:16])),
    ]
    quality_df = with_quality(
        documents(spark, rows), [-0.5], QualityRules(min_log_ratio=-0.5)
    )
    assert {row.doc_id for row in quality_df.collect() if row.kept} == {1, 3}


def test_empty_trusted_corpus_produces_zero_log_ratios(spark, no_docs):
    model = fit_log_ratios(no_docs, documents(spark, [(1, generate_text(1, 60))]))
    assert set(model) == {0}
    assert with_quality(no_docs, model).collect() == []
