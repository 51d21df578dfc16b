"""Quality filtering based on text statistics and similarity to trusted text.

Similarity is the log-likelihood ratio of a text's hashed n-grams under two multinomials, one fitted
on trusted text and one on the raw corpus (Xie et al., NeurIPS 2023), divided by the n-gram count.

Only built-in Spark functions are used. The model has a fixed number of buckets and is embedded in
the query plan as a constant, so scoring a corpus takes a single scan with no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.columns import (
    WORD_PATTERN,
    constant_array,
    let,
    with_struct_fields,
    extract_words,
)

# Preserve case and punctuation, which are the signals for all-caps text and markup.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A raw corpus is mostly good text, so good text scores about 0. ``min_log_ratio`` is set below
    that: it rejects a text whose average n-gram is over a fifth less likely in trusted text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 10_000,
    pseudo_count: float = 10.0,
) -> list[float]:
    """Compute ``ln(p_trusted / p_raw)`` per bucket of hashed unigrams and bigrams, using all rows.

    Raw counts are scaled to the trusted total before ``pseudo_count`` is added to both, so the two
    multinomials are smoothed equally and sparse buckets score about 0. If either DataFrame has no
    text, all log ratios are 0.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted_docs, buckets)
    raw_counts = _count_ngrams_by_bucket(raw_docs, buckets)
    if not trusted_counts or not raw_counts:
        return [0.0] * buckets
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    return [
        math.log(trusted_counts.get(bucket, 0) + pseudo_count)
        - math.log(raw_counts.get(bucket, 0) * scale + pseudo_count)
        for bucket in range(buckets)
    ]


def with_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags for each text, replacing columns of the same names.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in three-word windows that occur more than once in the text.
    - ``base_failed``: the text is too short or too repetitive.
    - ``kept``: the base checks pass and ``log_ratio`` is at or above the threshold.
    - ``log_ratio``: the mean log ratio of the text's n-grams, or 0 if it has none.

    Each row is evaluated on its full text and nothing else, so duplicate rows get the same result
    and IDs may be null. Null and empty texts score 0 on every metric and fail as too short.
    """
    text = F.coalesce("text", F.lit(""))
    docs_with_metrics = with_struct_fields(
        docs, let(extract_words(text), lambda words: _text_metrics(text, words))
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = too_short | too_repetitive
    quality_fields = let(
        _mean_log_ratio(text, log_ratios),
        lambda log_ratio: F.struct(
            base_failed.alias("base_failed"),
            (~base_failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
            log_ratio.alias("log_ratio"),
        ),
    )
    return with_struct_fields(docs_with_metrics, quality_fields)


def _pair_adjacent_tokens(tokens: Column) -> Column:
    """Pair each ``token`` with the next one as ``follower``, which is null for the last token."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.arrays_zip(tokens.alias("token"), next_tokens.alias("follower"))


def _ngram_buckets(pair: Column, buckets: int) -> tuple[Column, Column]:
    """Return the hash buckets of the unigram and the bigram that start at a token.

    A missing bigram maps to the sentinel index ``buckets``.
    """
    token = pair["token"]
    next_token = pair["follower"]
    bigram_bucket = F.pmod(F.xxhash64(token, next_token), buckets)
    return F.pmod(F.xxhash64(token), buckets), F.when(
        next_token.isNull(), buckets
    ).otherwise(bigram_bucket)


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> dict[int, int]:
    tokens = docs.select(extract_words("text", TOKEN_PATTERN).alias("tokens"))
    # Unlike explode, explode_outer adds no inferred filter that would tokenize every text twice.
    pairs = tokens.select(
        F.explode_outer(_pair_adjacent_tokens(F.col("tokens"))).alias("pair")
    ).dropna()
    ngrams = pairs.select(
        F.explode(F.array(*_ngram_buckets(F.col("pair"), buckets))).alias("bucket")
    )
    return dict(
        ngrams.where(F.col("bucket") < buckets).groupBy("bucket").count().collect()
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    lookup_table = constant_array([*log_ratios, 0], "double")

    def add_log_ratios(acc: Column, pair: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(pair, len(log_ratios))
        return acc + lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

    def compute_mean(tokens: Column) -> Column:
        total = F.aggregate(_pair_adjacent_tokens(tokens), F.lit(0.0), add_log_ratios)
        return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))

    return let(extract_words(text, TOKEN_PATTERN), compute_mean)


def _text_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _repeated_words(words),
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by three-word windows that occur more than once.

    Sorting makes duplicate windows adjacent, which avoids quadratic time on long texts. All windows
    are first sorted as packed integers, with a hash in the high bits and the start index in the low
    bits. Only the few that share a hash are then sorted by their words.
    """
    packed_windows = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda third_word, i: F.shiftleft(
            F.xxhash64(words[i], words[i + 1], third_word), 31
        ).bitwiseOR(i),
    )
    candidates = _filter_duplicate_items(
        packed_windows, lambda packed: F.shiftright(packed, 31)
    )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        window = F.array_join(F.slice(words, start + 1, 3), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    starts = _filter_duplicate_items(
        F.transform(candidates, unpack_window), lambda item: item["window"]
    )["start"]
    covered_indices = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered_indices))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
