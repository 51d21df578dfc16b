import random
import re

import pytest

from shortfall.llm.license_texts import PHRASES
from shortfall.llm.licenses import scan_licenses
from shortfall.llm.queries import license_labels
from tests.llm.corpora import (
    assert_native,
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_phrase_matches(doc_id, text):
    words = license_words(text)
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_sample_document_phrases_match_brute_force(spark, small_dir, sample_rows):
    result_df = license_labels(spark, small_dir)
    expected = [reference_phrase_matches(*row) for row in sample_rows]
    assert sort_rows(result_df.select(BASE_COLUMNS).collect()) == sort_rows(expected)
    assert_native(result_df)


@pytest.mark.parametrize("tenths", [5, 7, 10])
def test_filters_keep_every_block_meeting_containment_threshold(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(30)]
    templates = [
        (f"t{i}", set(rng.choices(vocabulary, weights, k=i + 1))) for i in range(10)
    ]
    tokenized_docs = [
        rng.choices(vocabulary, weights, k=rng.randrange(70)) for _ in range(60)
    ]
    expected = [
        (doc_id, start, label, len(overlap) / len(template))
        for doc_id, words in enumerate(tokenized_docs)
        for start in range(0, max(1, len(words) - 10), 10)
        for label, template in templates
        if 10 * len(overlap := template & set(words[start : start + 20]))
        >= tenths * len(template)
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, tokenized_docs))),
        [(label, " ".join(words)) for label, words in templates],
        containment=tenths / 10,
        stride=10,
    )
    assert sort_rows(
        result_df.selectExpr("doc_id", "inline(matches)").collect()
    ) == sort_rows(expected)


def test_labels_license_notices_at_any_position(spark):
    mit_header = (
        "# Permission is hereby granted, free of charge, to anybody obtaining a copy of this\n"
        "# software and associated documentation files, to deal in the Software without restriction"
    )
    rows = [
        (1, f"{generate_text(1, 5000)}\n{mit_header}"),
        (2, "Licensed under CC BY-NC 4.0. ALL rights\nRESERVED; cc_by"),
        (3, f"{generate_text(3, 61)} Licensed under the Apache License, Version 2.0."),
        (4, "all rights reservedé, under the license"),
    ]
    result_rows = (
        scan_licenses(documents(spark, rows))
        .select(*BASE_COLUMNS, "labels", "score")
        .collect()
    )
    assert [row[2:] for row in sort_rows(result_rows)] == [
        (0, None, None, "", "mit", 22 / 24),
        (3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1),
        (0, None, None, "", "apache-2.0", 1),
        (0, None, None, "", "", 0),
    ]


def test_edge_cases_produce_one_row_per_input_row(odd_docs):
    expected = [
        (*reference_phrase_matches(*row), "", 0, [])
        for row in make_edge_case_documents()
    ]
    assert sort_rows(scan_licenses(odd_docs).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []


@pytest.mark.parametrize(
    "bad", [{"stride": 3}, {"containment": 0}, {"templates": [("x", "...")]}]
)
def test_rejects_settings_that_would_miss_matches(no_docs, bad):
    with pytest.raises(ValueError):
        scan_licenses(no_docs, **bad)
