import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shortfall.llm.queries import repeated_passages
from shortfall.llm.substrings import parse_block, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def find_duplicate_positions(words, seen, window):
    """Return word positions covered by n-grams in ``seen``, updating ``seen`` during the scan."""
    positions = set()
    for start in range(len(words) - window + 1):
        ngram = tuple(words[start : start + window])
        if ngram in seen:
            positions.update(range(start, start + window))
        seen.add(ngram)
    return positions


def brute_force(rows, window=20):
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        words = split_words(text)
        duplicate_positions = find_duplicate_positions(words, seen, window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(duplicate_positions),
            deduped_text,
        )
    return sort_rows(results[row] for row in rows)


def outcome(result_df):
    rows = result_df.collect()
    return sort_rows((*row[:3], " ".join(split_words(row.text))) for row in rows)


WORDS = st.lists(st.sampled_from("abc"), max_size=40)


@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 6))
def test_parse_block_covers_exactly_the_duplicate_windows(block, references, window):
    seen = set()
    for reference in references:
        find_duplicate_positions(reference, seen, window)
    spans = parse_block(block, references, window)
    assert {i for span in spans for i in range(*span)} == find_duplicate_positions(
        block, seen, window
    )


def test_parse_block_finds_window_spanning_two_short_factors():
    assert parse_block("abcdef", ["abc", "bcde", "def"], 4) == [(1, 5)]


def test_sample_documents_match_brute_force(spark, small_dir, sample_rows):
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force(sample_rows)
    ]
    assert (
        sort_rows(repeated_passages(spark, small_dir).drop("spans").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("window", "block_size", "letters"), [(7, 5, "abc"), (12, 256, "ab")]
)
def test_dense_overlaps_match_brute_force(
    spark, as_if_large, window, block_size, letters
):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices(letters, k=rng.randrange(80)))) for i in range(60)]
    rows += [
        (60, "z " * (window + 1)),
        (61, "y " * window),
        (62, "x w " * (window // 2 + 2)),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows[::-1]), window, block_size
    )
    assert outcome(result_df) == brute_force(rows, window)


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(0, 55)
    phrase = generate_text(1, 19)
    rows = [(i, f"a{i}\n{passage} b{i}\n\n{phrase} c{i}") for i in range(300)] + [
        (None, passage)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert result[0].text == rows[0][1]
    assert result[None].text == ""
    assert all(result[i].text == f"a{i}\nb{i}\n\n{phrase} c{i}" for i in range(1, 300))
    assert result[9].spans == [(1, 56)]


def test_edge_case_documents_match_brute_force(odd_docs):
    result_df = remove_repeated_passages(odd_docs)
    assert outcome(result_df) == brute_force(make_edge_case_documents())
    assert result_df.where("text IS NULL").count() == 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert outcome(remove_repeated_passages(documents(spark, rows))) == brute_force(
        rows
    )
