"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regular expressions, whitespace is the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words delimited by ASCII whitespace.

    Null text produces an empty array.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_hex(value: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order array functions, so it would
    otherwise recompute ``value`` for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[float | str], element_type: str) -> Column:
    """Build a constant array of numbers or space-free strings, for lookups without a join."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(
        f"array<{element_type}>"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same names.

    The struct passes through ``explode`` so later filters and projections do not recompute it.
    """
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
