"""Parse semicolon-separated files into records, splitting large files across tasks.

A quoted field may contain line breaks, so a task that starts mid-file cannot know whether it starts
inside quotes. It tracks both parser states until they agree on a record boundary, usually at the
first quoted field, and parses records from there. The text before that boundary (the head) and any
incomplete record at the end of the block (the tail) are fragments that a small second step merges.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shortfall.storage import write_out

# If the quote state is still ambiguous after this many characters, assume no quoted field is open.
MAX_RECORD_CHARS = 2**20

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"[^;]*+|(?!")[^;]*+'
_UNCLOSED_QUOTE_PATTERN = re.compile(rf'(?:(?:{_FIELD});)*+"{_QUOTED_TEXT}')

_ROWS_PER_BATCH = 10_000
_FRAGMENT_SCHEMA = pa.schema(
    {"file": pa.int64(), "block": pa.int64(), "kind": pa.string(), "text": pa.string()}
)


def read_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data records from a single scan of a text source.

    Both have the columns ``file`` (a hash of the path) and ``text``. Blank lines are skipped.
    Evaluating the records fails if a quoted field is never closed or exceeds ``MAX_RECORD_CHARS``.
    """
    block_lines = lines.select(
        file_id(), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    fragments = write_out(
        block_lines.mapInArrow(_split_blocks, from_arrow_schema(_FRAGMENT_SCHEMA))
    )
    # A "seam" groups a block's tail, any following blocks with no known record boundary, and the next head.
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_window = (
        Window.partitionBy("file").orderBy("block", "kind").rowsBetween(*frame_bounds)
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    boundary_records = (
        fragments.where(F.col("kind").isin("head", "middle", "tail"))
        .withColumn("seam", F.count_if(F.col("kind") == "head").over(preceding_window))
        .groupBy("file", "seam")
        .agg(F.array_join(ordered_texts, "").alias("text"))
        .mapInArrow(_merge_boundary_records, from_arrow_schema(_FRAGMENT_SCHEMA))
    )
    records = fragments.where("kind = 'record'").union(boundary_records)
    return fragments.where("kind = 'header'").select("file", "text"), records.select(
        "file", "text"
    )


def file_id() -> Column:
    """Return the path hash that ``read_records`` uses as ``file``. Works with any file source."""
    return F.xxhash64("_metadata.file_path").alias("file")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes; see ``unquoted``."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(rf"\G({_FIELD});"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ";")
    )


def unquoted(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Quotes in unquoted fields are literal."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _ends_inside_quotes(line: str, starts_inside_quotes: bool) -> bool:
    if '"' not in line:
        return starts_inside_quotes
    return (
        _UNCLOSED_QUOTE_PATTERN.fullmatch('"' * starts_inside_quotes + line) is not None
    )


def _take_head(lines: Iterator[str]) -> tuple[str, bool]:
    """Consume lines up to an unambiguous record boundary; return the text and whether one was found."""
    head = []
    # For each candidate parser state: the length of the incomplete record, or 0 between records.
    pending_lengths = [0, 1]
    for line in lines:
        head.append(f"{line}\n")
        pending_lengths = [
            (n + len(line) + 1) * _ends_inside_quotes(line, n > 0)
            for n in pending_lengths
        ]
        pending_lengths = [n for n in pending_lengths if n <= MAX_RECORD_CHARS]
        if not any(pending_lengths):
            break
    return "".join(head), not any(pending_lengths)


def _assemble_records(
    lines: Iterable[str], kind: str = "record"
) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, text)`` for each complete record, then for the incomplete tail.

    ``lines`` must start at a record boundary. The ``kind`` argument labels only the first record.
    """
    pending: list[str] = []
    for line in lines:
        if _ends_inside_quotes(line, bool(pending)):
            pending.append(f"{line}\n")
        elif pending or line not in ("", "\r"):
            yield kind, "".join([*pending, line]) if pending else line
            kind, pending = "record", []
    yield "tail", "".join(pending)


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_block_runs() -> Iterator[tuple[tuple[int, int], list[str]]]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[key]).run_ends.to_pylist()
                for key in ("file", "block")
            ]
            offsets = sorted({0, *run_ends[0], *run_ends[1]})
            for start, end in zip(offsets, offsets[1:]):
                block_key = batch["file"][start].as_py(), batch["block"][start].as_py()
                yield block_key, batch["value"][start:end].to_pylist()

    for (file, block), block_runs in groupby(iter_block_runs(), key=lambda run: run[0]):
        lines = (line for _, run_lines in block_runs for line in run_lines)
        head, found_boundary = _take_head(lines) if block else ("", True)
        yield from _to_record_batches(
            file, block, [("head" if found_boundary else "middle", head)]
        )
        if found_boundary:
            yield from _to_record_batches(
                file, block, _assemble_records(lines, "record" if block else "header")
            )


def _merge_boundary_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for boundary_row in (row for batch in batches for row in batch.to_pylist()):
        *records, (_, tail) = _assemble_records(boundary_row["text"].split("\n"))
        if tail:
            raise ValueError(
                f"A quote is not closed in the record that begins {tail[:200]!r}"
            )
        yield from _to_record_batches(boundary_row["file"], 0, records)


def _to_record_batches(
    file: int, block: int, fragments: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(
        (fragment for fragment in fragments if fragment[1]), _ROWS_PER_BATCH
    ):
        key_arrays = [pa.repeat(file, len(chunk)), pa.repeat(block, len(chunk))]
        yield pa.record_batch([*key_arrays, *zip(*chunk)], schema=_FRAGMENT_SCHEMA)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
