import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shortfall.llm import language_model
from shortfall.llm.language_model import TrainingConfig, fit_language_model, score_texts
from shortfall.llm.queries import language_model_scores
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_documents,
    split_words,
)

SMALL_TRAINING_CONFIG = TrainingConfig(table_bits=12, shipped_tokens=600)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def assert_has_unigram_scores(scored_rows, rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), unigram_score)
        )
    actual = sort_rows(
        (r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored_rows
    )
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in sort_rows(expected)]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_dir, sample_rows
):
    scored_rows = language_model_scores(spark, small_dir).collect()
    training_rows = [
        row for row in sample_rows if zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    assert_has_unigram_scores(scored_rows, sample_rows, training_rows)
    assert {row.doc_id for row in scored_rows if not row.held_out} == {
        row[0] for row in training_rows
    }
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(t)) for _, t in training_rows)
    }
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )


def test_skip_gram_features_learn_dependencies_beyond_trigram_context(spark):
    rng = random.Random(1)

    def generate_sequence(rule):
        numbers = rng.choices(range(40), k=3)
        while len(numbers) < 30:
            numbers.append(rule(numbers[-3]) % 40)
        return " ".join(f"w{number}" for number in numbers)

    training_df = documents(
        spark, [(i, generate_sequence(lambda n: n + 7)) for i in range(3000)]
    )
    test_df = documents(
        spark,
        [
            (1, generate_sequence(lambda n: n + 7)),
            (2, generate_sequence(lambda n: n + 8)),
        ],
    )
    model = fit_language_model(
        training_df, TrainingConfig(features=((1,), (3,)), table_bits=12)
    )
    in_distribution, out_of_distribution = (
        score_texts(test_df, model).orderBy("doc_id").collect()
    )
    assert in_distribution.score > in_distribution.base_score / 2
    assert out_of_distribution.score < out_of_distribution.base_score


def test_next_slot_probabilities_sum_to_one(spark, sample_rows):
    model = fit_language_model(documents(spark, sample_rows), SMALL_TRAINING_CONFIG)
    sequences = np.array([[3, 700, slot] for slot in range(1000)], np.uint32)
    probs = np.ones(sequences.size)
    positions = np.tile(np.arange(3), len(sequences))
    for softmax in model.slots.predictions(sequences.ravel(), positions):
        probs[softmax.part] *= softmax.odds.take(softmax.observed) / softmax.totals
    assert probs[2::3].sum() == pytest.approx(1, abs=1e-4)
    assert model.slots.slot_mass.sum() == model.n_tokens + 0.5 * (
        model.n_distinct + 500
    )


@pytest.fixture(
    scope="module",
    params=[
        TrainingConfig(),
        TrainingConfig(shipped_tokens=500),
        TrainingConfig(shipped_tokens=550, bucket_tokens=99),
    ],
    ids=["all in tasks", "one bucket a slot", "many buckets"],
)
def phrase_model(spark, request):
    """Fit a model on two synthetic phrases whose words share suffixes and are rarer than 600 others."""
    rng = random.Random(2)
    frequent_words = [f"w{number}" for number in range(600)]
    texts = [" ".join(rng.sample(frequent_words, 600)) for _ in range(110)]
    texts += ["railway station", "essay question"] * 100 + [
        f"w1 {i}on" for i in range(150)
    ]
    return fit_language_model(documents(spark, enumerate(texts)), request.param)


def test_context_distinguishes_rare_words_with_same_suffix(spark, phrase_model):
    texts = ["railway station", "essay question", "railway question", "essay station"]
    scored_df = score_texts(documents(spark, enumerate(texts)), phrase_model).orderBy(
        "doc_id"
    )
    scores = [row.score for row in scored_df.collect()]
    assert min(scores[:2]) > max(scores[2:]) + 0.2


def test_next_word_probabilities_sum_to_one(spark):
    words = [f"w{number}on" for number in range(900)]
    training_df = documents(
        spark, [(i, f"{word} {word}") for i, word in enumerate(words + words[:700])]
    )
    model = fit_language_model(
        training_df, TrainingConfig(features=((2,),), shipped_tokens=600)
    )
    # The only feature skips a word, so each text's end-of-text probability equals an empty text's.
    test_df = documents(spark, enumerate(["", *words, "unheard-of-notion"]))
    eos_prob, *text_probs = [
        10**row.score for row in score_texts(test_df, model).orderBy("doc_id").collect()
    ]
    slot_ids = np.arange(1000)
    slot_probs = np.ones(len(slot_ids))
    for softmax in model.slots.predictions(slot_ids, np.zeros_like(slot_ids)):
        slot_probs[softmax.part] *= softmax.odds.take(softmax.observed) / softmax.totals
    unseen_suffix_prob = slot_probs[model.slots.slot_mass == 0.5].sum()
    assert eos_prob + sum(text_probs) / eos_prob + unseen_suffix_prob == pytest.approx(
        1, abs=1e-5
    )


def test_fits_and_scores_edge_cases(odd_docs):
    scored_rows = score_texts(
        odd_docs, fit_language_model(odd_docs, SMALL_TRAINING_CONFIG)
    ).collect()
    assert_has_unigram_scores(
        scored_rows, make_edge_case_documents(), make_edge_case_documents()
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1


def test_model_fit_on_empty_input_has_no_known_tokens(odd_docs, no_docs):
    model = fit_language_model(no_docs, SMALL_TRAINING_CONFIG)
    assert_has_unigram_scores(
        score_texts(odd_docs, model).collect(), make_edge_case_documents(), []
    )
    assert score_texts(no_docs, model).collect() == []


def test_weight_update_serialization_is_compact_and_lossless():
    rng = np.random.default_rng(3)
    usage_counts = rng.integers(0, 40, 1024).astype(np.uint32)
    deltas = rng.integers(-20, 20, (1024, 10)).astype(np.int32)
    usage_counts[0], deltas[0, :2] = 2**32 - 1, (-(2**31), 2**31 - 1)
    packed = language_model._pack_update(usage_counts, deltas)
    assert len(packed) < (usage_counts.nbytes + deltas.nbytes) / 4
    assert all(
        map(
            np.array_equal,
            language_model._unpack_update(packed),
            (usage_counts, deltas),
        )
    )
