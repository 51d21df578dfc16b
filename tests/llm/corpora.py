"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

SYLLABLES = "an ber ci do el fa gü ho is ja ké lo mi nu or pa".split()

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "row record plan doc document found spans size copies target count block words score kept "
    "n_words n_tokens signatures fingerprint ids token start labels owner runs leader a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 70)),
        (None, generate_text(9, 55)),
        (None, None),
        (
            -3,
            "\n"
            + generate_text(10, 30)
            + "\n\n"
            + generate_text(10, 30)
            + "\r\n"
            + generate_text(10, 30)
            + "\n",
        ),
        (2**40, generate_text(11, 30_000)),
        (12, "again " * 3_000),
        (13, "x" * 20_000 + " " + "7" * 20_000),
        (
            14,
            "İSTANBUL ΟΔΟΣ \u212a ǅ e\u0301 no\xa0break\u2003wide \x1c \x85 \0 😀 日本語 don't ²½",
        ),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("theirs").alias(name) for name in CLASHING_NAMES])


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))
