"""Queries that run the corpus operators on a ``documents`` table with production settings.

Queries return digests instead of full texts and token lists, which makes runs easy to compare.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.bpe import Vocabulary, encode, with_decoded
from shortfall.llm.columns import to_hex, extract_words
from shortfall.llm.identifiers import FORMAT_KINDS
from shortfall.llm.language_model import fit_language_model, score_texts
from shortfall.llm.licenses import scan_licenses
from shortfall.llm.mixing import assign_cyclic_weights, with_copies
from shortfall.llm.personal_data import with_personal_data
from shortfall.llm.quality import fit_log_ratios, with_quality
from shortfall.llm.simhash import near_duplicate_groups
from shortfall.llm.substrings import remove_repeated_passages
from shortfall.llm.token_counts import PieceCounter, count_tokens
from shortfall.operators.joins import broadcast_if_small
from shortfall.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def evaluate_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` against the subset marked as good in the ``labels`` table of ``data_dir``."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    trusted_ids = labels.where(F.col("quality") == 1).select("doc_id")
    trusted_docs = docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    return with_quality(docs, fit_log_ratios(trusted_docs, docs))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and decoded text."""
    vocabulary = Vocabulary.read(_tokenizer_path(tokenizer_dir, BPE_FILE))
    return with_decoded(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(docs, data_dir).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    scanned_docs = scan_licenses(read_documents(spark, data_dir))
    return scanned_docs.withColumn("matches", F.to_json("matches"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word passages that occur earlier in the corpus."""
    kept_digest = F.sha2(F.concat_ws(" ", extract_words("text")), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest, F.to_json("spans").alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select(
        "doc_id", "source", F.size(extract_words("text")).alias("size")
    )
    sampling_plan = with_copies(
        doc_sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return sampling_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into BPE tokens and decode them again."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans and its counts of format matches by kind."""
    format_matches = F.filter("spans", lambda span: span["by_format"])

    def count_matches(kind: str) -> Column:
        matches = F.filter(format_matches, lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    return with_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, FORMAT_KINDS),
        F.sha2(_format_spans(format_matches), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word-piece tokens and unknown words in each document."""
    counter = PieceCounter.from_sentencepiece(
        _tokenizer_path(tokenizer_dir, WORD_PIECE_FILE)
    )
    return count_tokens(
        read_documents(spark, data_dir), counter, ["doc_id", "lang", "source"]
    )


def _tokenizer_path(folder: str | None, filename: str) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and start.

    Kinds follow the order of ``FORMAT_KINDS``; all other kinds sort last.
    """

    def to_sort_key(span: Column) -> Column:
        rank = -F.array_position(F.lit(list(reversed(FORMAT_KINDS))), span["kind"])
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(rank.alias("rank"), *fields)

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
    span_strings = F.transform(
        sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(span_strings, ",")
