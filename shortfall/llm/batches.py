"""Executor-side helpers for chunking Arrow batches and splitting text into word arrays."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``. It must yield sequences of columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous slices whose ``sizes`` sum to ``target_size``, to within one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts; ``codes`` index into ``distinct``.

    The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null text produces no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_tokens = tokens.flatten()
        is_word = pc.not_equal(flat_tokens, "")
        empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        encoded = flat_tokens.filter(is_word).cast(pa.string()).dictionary_encode()
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.offsets[:-1], self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        indices = np.arange(len(self.codes))
        return indices[indices + width <= np.repeat(self.offsets[1:], self.lengths)]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        sums = np.bincount(self.rows(), weights=values, minlength=len(self.lengths))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)
