"""Turn raw documents into a training set: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to Parquet and read back as the next stage's ``docs``, so losing an executor
never recomputes an earlier stage. All stages but the last return exactly ``DOCUMENT_COLUMNS``;
extra input columns are dropped regardless of name. Empty input produces empty output, text is
never truncated, and all columns are nullable.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.mixing import mix, assign_cyclic_weights
from shortfall.llm.personal_data import redact
from shortfall.llm.queries import (
    SOURCE_WEIGHTS,
    encode_and_decode,
    evaluate_quality,
    read_documents,
)
from shortfall.llm.simhash import SimHashConfig, drop_near_duplicates
from shortfall.session import build_session
from shortfall.storage import write_out

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or unlike those labelled good.

    Duplicate rows get the same result, and documents exactly at a threshold are kept.
    """
    evaluated_df = evaluate_quality(docs.select(DOCUMENT_COLUMNS), sf_dir)
    return evaluated_df.where("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the lowest ID of each.

    Duplicate rows collapse to one, and all null and empty texts form a single cluster. Null IDs
    sort last.
    """
    config = SimHashConfig(shingle_words=3, max_distance=3)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), config)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Null text stays null and keeps its original ``n_chars``.
    """
    redacted_df = redact(docs.select(DOCUMENT_COLUMNS))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source's share of words approximates its weight.

    Each row is emitted up to three times, and copies keep their ``doc_id``. The null source sorts
    last, and duplicate rows are sampled independently.
    """
    return mix(
        docs.select(DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ``ids``, with digests of the IDs and of the decoded text.

    Duplicate rows are preserved. Null and empty texts produce no tokens.
    """
    return encode_and_decode(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the encoded training set."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the training set")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
