"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, KDD 2004).

Very common terms are uninformative and very rare ones are mostly typos, so the lexicon keeps only
terms within an inverse document frequency (IDF) band. A signature is the hash of a text's sorted,
distinct lexicon terms. Changing one term changes the signature, so signatures are also computed
for random subsets of the lexicon, some of which will be unaffected by a given edit.

Uses only built-in Spark functions. Fitting is one aggregation; fingerprinting needs no shuffle.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.columns import constant_array, to_hex, let, extract_words

TERM_PATTERN = r"[\p{L}\p{N}]+"

# Keep terms that occur in 0.01% to 10% of documents.
IDF_BAND = (math.log(10), math.log(10_000))

# Each entry h samples 1 / 2**h of the lexicon. Sparse subsets tolerate larger edits but are more
# often empty, so more of them are used.
SUBSAMPLING_LEVELS = (0, *(level for level in range(1, 10) for _ in range(level)))

_BLOOM_FILTER_WORDS = 2**17


@dataclass(frozen=True)
class Lexicon:
    """Terms within the IDF band, stored in a 1 MiB Bloom filter regardless of corpus size.

    False positives are deterministic, with a rate of about 0.1% at 200,000 terms.
    """

    filter_words: Sequence[int]

    def holds(self, term_hash: Column) -> Column:
        word = constant_array(self.filter_words, "bigint")[_bloom_word_index(term_hash)]
        return F.bitwise_not(word).bitwiseAND(_bloom_bit_mask(term_hash)) == 0


def fit_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Build a lexicon of the terms whose IDF is within ``idf_band``, inclusive.

    IDF is ``ln(rows / rows with the term)``, counting duplicate and empty rows. An empty
    DataFrame produces an empty lexicon.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    bloom_words = (
        docs.select(F.explode(_hash_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
        .where(idf.between(*idf_band))
        .groupBy(_bloom_word_index(F.col("term")))
        .agg(F.bit_or(_bloom_bit_mask(F.col("term"))))
    )
    bits_by_index = dict(bloom_words.collect())
    return Lexicon(
        [bits_by_index.get(index, 0) for index in range(_BLOOM_FILTER_WORDS)]
    )


def signatures(
    text: Column,
    lexicon: Lexicon,
    levels: Sequence[int] = SUBSAMPLING_LEVELS,
    min_terms: int = 5,
    seed: int = 0,
) -> Column:
    """Compute one 64-bit signature per lexicon subset, or null if the text has no terms in it.

    Terms are lowercased runs of letters and digits; order, repetition, case and punctuation are
    ignored. A text with fewer than ``min_terms`` lexicon terms falls back to all of its terms, to
    avoid collisions between unrelated short texts. Null or empty text has only null signatures.
    Time complexity is ``O(n log n)`` in the length of the text.
    """
    rng = random.Random(seed)
    masks = [sum(1 << bit for bit in rng.sample(range(63), level)) for level in levels]
    patterns = [mask & rng.getrandbits(63) for mask in masks]

    def select_terms(terms: Column) -> Column:
        in_band = F.filter(terms, lambda term: lexicon.holds(term))
        return let(
            in_band,
            lambda matched: F.when(F.size(matched) >= min_terms, matched).otherwise(
                terms
            ),
        )

    def hash_subset(terms: Column, mask: Column, pattern: Column) -> Column:
        subset = F.filter(terms, lambda term: term.bitwiseAND(mask) == pattern)
        return let(
            subset, lambda sampled: F.when(F.size(sampled) > 0, F.xxhash64(sampled))
        )

    return let(
        F.sort_array(let(_hash_terms(text), select_terms)),
        lambda terms: F.zip_with(
            constant_array(masks, "bigint"),
            constant_array(patterns, "bigint"),
            lambda mask, pattern: hash_subset(terms, mask, pattern),
        ),
    )


def with_signatures(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add or replace the ``signatures`` column, fitting a lexicon on ``docs`` if none is given.

    Signatures use only the row's text, so null or duplicate ids and other columns have no effect.
    """
    return docs.withColumn(
        "signatures", signatures(F.col("text"), lexicon or fit_lexicon(docs))
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null.

    The result is 1 for identical texts or two texts without terms, and near 0 for unrelated texts.
    """
    matches = F.array_compact(
        F.zip_with(
            left,
            right,
            lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b)),
        )
    )
    match_ratio = let(
        matches,
        lambda flags: F.try_divide(F.size(F.array_remove(flags, False)), F.size(flags)),
    )
    return F.coalesce(match_ratio, F.lit(1.0))


def format_fingerprint(signatures_col: Column | str) -> Column:
    """Format signatures as a colon-separated hex string, with empty fields for nulls."""
    return F.array_join(
        F.transform(signatures_col, lambda signature: to_hex(signature)), ":", ""
    )


def _hash_terms(text: Column) -> Column:
    hashes = F.transform(
        extract_words(text, TERM_PATTERN), lambda term: F.xxhash64(F.lower(term))
    )
    return F.array_distinct(hashes)


def _bloom_word_index(term_hash: Column) -> Column:
    return (
        F.shiftrightunsigned(term_hash, 18)
        .bitwiseAND(_BLOOM_FILTER_WORDS - 1)
        .cast("int")
    )


def _bloom_bit_mask(term_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function(
            "shiftleft", one, F.shiftright(term_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
