"""License detection using an exact set-similarity join (Xiao, Wang, Lin and Yu, WWW 2008).

Texts are split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words. With words sorted by ascending corpus frequency, three
filters prune candidate pairs that cannot reach that overlap, with no false negatives:

- prefix: the block must contain one of the template's first ``size - overlap + 1`` words;
- length: the block must contain at least ``overlap`` words from the template vocabulary;
- position: the block must have at least ``overlap`` words from the shared word onward.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.columns import ascii_lower, let, extract_words
from shortfall.llm.license_texts import PHRASES, TEMPLATES
from shortfall.storage import write_out

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LabeledTexts = Sequence[tuple[str, str]]
_TokenizedTexts = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    containment: float = 0.9,
    stride: int = 32,
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and the license matches in its text.

    - ``n_words``: the number of runs of letters and digits, after ASCII lowercasing.
    - ``n_base``, ``first_word``, ``last_word``: the number of matches of ``phrases``, and the
      zero-based word offsets of the first and last match; the offsets are null if none match.
    - ``base_labels``, ``labels``: the labels of matched phrases, and of matched phrases and
      templates combined; deduplicated, sorted and comma-separated.
    - ``score``: the highest containment of a matched template; 0 if none match.
    - ``matches``: the ``block_start``, ``label`` and ``containment`` of every matching block.

    Blocks start every ``stride`` words and span ``2 * stride`` words, so any passage of ``stride``
    words fits in one block regardless of text length. The ``containment`` threshold is inclusive.
    Null and empty texts have no words and empty labels. Rows are scanned independently even if
    their ids are null or duplicated, and other columns are ignored.
    """
    tokenized_templates = _tokenize_texts(templates)
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    if any(len(words) > stride for _, words in tokenized_templates):
        raise ValueError(
            "stride must be at least the number of words in the longest template"
        )
    vocabulary = sorted({word for _, words in tokenized_templates for word in words})

    def extract_features(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, _tokenize_texts(phrases)).alias("places"),
            _blocks(words, vocabulary, stride).alias("blocks"),
        )

    feature_columns = F.inline(
        F.array(
            let(
                extract_words(ascii_lower("text"), LICENSE_WORD_PATTERN),
                extract_features,
            )
        )
    )
    doc_features = write_out(
        docs.select("doc_id", feature_columns).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    blocks = doc_features.select("row", F.posexplode("blocks").alias("block", "words"))
    matches = (
        _containment_join(blocks, tokenized_templates, containment)
        .groupBy(
            "row", (F.col("block").cast("long") * stride).alias("block_start"), "label"
        )
        .agg(F.max("containment").alias("containment"))
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("block_start", "label", "containment")).alias(
                "matches"
            )
        )
    )
    sorted_matches = F.sort_array(F.coalesce("matches", F.array()))
    return doc_features.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(F.concat("places.label", sorted_matches["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        sorted_matches.alias("matches"),
    )


def _tokenize_texts(labeled_texts: LabeledTexts) -> _TokenizedTexts:
    tokenized = [
        (label, re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode()))
        for label, text in labeled_texts
    ]
    if not tokenized or not all(words for _, words in tokenized):
        raise ValueError("There must be a phrase and a template, and each needs a word")
    return tokenized


def _find_phrase_matches(words: Column, phrases: _TokenizedTexts) -> Column:
    """Return the ``start`` and ``label`` of every phrase occurrence."""
    first_words = sorted({phrase[0] for _, phrase in phrases})
    candidate_starts = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )

    def match_phrase(starts: Column, label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_, [F.get(words, start + i) == word for i, word in enumerate(phrase)]
            )

        return F.transform(
            F.filter(starts, matches_at),
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )

    return let(
        candidate_starts,
        lambda starts: F.concat(*[match_phrase(starts, *entry) for entry in phrases]),
    )


def _blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return each block's distinct words in ``vocabulary``. Other words cannot affect overlap."""

    def build_block(start: Column) -> Column:
        block_words = F.slice(words, start, 2 * stride)
        return F.array_distinct(
            F.filter(block_words, lambda word: word.isin(vocabulary))
        )

    last_start = F.greatest(F.size(words) - stride, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last_start, F.lit(stride)), build_block)


def _containment_join(
    blocks: DataFrame, templates: _TokenizedTexts, threshold: float
) -> DataFrame:
    """Return (block, template label) pairs that meet ``threshold``. May contain duplicates."""
    # Only template words are counted, so the templates bound the collected counts and the index.
    word_counts = (
        blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    frequency = {word: 0 for _, words in templates for word in words} | dict(
        word_counts.collect()
    )
    words_by_frequency = sorted(frequency, key=lambda word: (-frequency[word], word))
    index = _build_prefix_index(
        blocks.sparkSession, templates, words_by_frequency, threshold
    )

    word_order = F.lit(words_by_frequency)
    ranks = F.transform("words", lambda word: F.array_position(word_order, word))
    probes = blocks.withColumn("tokens", F.sort_array(ranks, asc=False)).select(
        "row",
        "block",
        "tokens",
        F.posexplode_outer("tokens").alias("position", "token"),
    )
    length_filter = F.size("tokens") >= F.col("needed")
    position_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("tokens", "template"))
    return (
        probes.join(F.broadcast(index), "token")
        .where(length_filter & position_filter & (overlap >= F.col("needed")))
        .select(
            "row", "block", "label", (overlap / F.size("template")).alias("containment")
        )
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: _TokenizedTexts,
    words_by_frequency: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per template and prefix ``token``, with the minimum overlap in ``needed``."""
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, start=1)}
    entries = []
    for label, words in templates:
        tokens = sorted({word_ranks[word] for word in words}, reverse=True)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        template = F.lit(tokens).cast("array<bigint>").alias("template")
        entries.append(
            F.struct(
                F.lit(label).alias("label"),
                template,
                F.lit(min_overlap).alias("needed"),
            )
        )
    prefix = F.slice("template", 1, F.size("template") - F.col("needed") + 1)
    template_rows = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
    return template_rows.withColumn("token", F.explode(prefix))


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
