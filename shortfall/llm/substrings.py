"""Remove repeated passages by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus is its own reference: each text is parsed against the text that precedes it.

1. **Blocks.** Identical word windows have the same minimizer, so a window with a unique minimizer
   cannot repeat. The remaining windows, typically a small fraction, are extracted as short blocks.
2. **Index.** Each window in these blocks is mapped to the first block that contains it, so a
   block has at most one reference block per window, however common its passages are.
3. **Parse.** A block is greedily factorized against its references and its own preceding words.
   Factors at least one window long are duplicate spans. Greedy parsing may split a repeated
   window, so the windows that cross each factor boundary are checked as well.

Hashes are only used to select candidates; every removed word is verified against the actual text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.batches import (
    Words,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    chunk_text_batches,
)
from shortfall.llm.columns import DOCUMENT_KEY_TYPE, document_key, extract_words
from shortfall.operators.joins import skew_join
from shortfall.storage import write_out

Span = tuple[int, int]

_DOCUMENT_FIELD = f"document {DOCUMENT_KEY_TYPE}"
_WORD_AND_SPACE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_size: int = 256
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ID, or at a lower position in the same document.
    Windows are matched against the original input, before any removal. Each block covers up to
    ``block_size`` window start positions.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (word positions, end exclusive) and the remaining ``text`` with its whitespace preserved. Texts
    without duplicates are returned unchanged, even if null, empty or shorter than a window.

    Null IDs sort last, and different texts with the same ID are ordered by hash. Rows with the same
    ID and text are treated as one document and get the same result. Other columns are ignored.
    """
    if window < 1 or block_size < 1:
        raise ValueError("window and block_size must be positive")
    texts = docs.select("doc_id", "text", document_key().alias("document"))
    blocks = _assign_block_ids(_find_candidate_blocks(texts, window, block_size))
    spans = write_out(
        _find_duplicate_spans(
            blocks, write_out(_find_reference_blocks(blocks, window)), window
        )
    )

    def remove_duplicate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            merged_spans = [
                _merge_spans(doc_spans or ())
                for doc_spans in chunk["spans"].to_pylist()
            ]
            removed_counts = [
                sum(end - start for start, end in doc_spans)
                for doc_spans in merged_spans
            ]
            deduplicated_texts = list(
                map(_remove_spans, chunk["text"].to_pylist(), merged_spans)
            )
            yield [chunk["doc_id"], removed_counts, merged_spans, deduplicated_texts]

    n_words = F.size(extract_words("text")) + F.col("n_removed")
    return map_batches(
        skew_join(texts, spans, ["document"], "left").select("doc_id", "text", "spans"),
        remove_duplicate_spans,
        "doc_id long, n_removed long, spans array<struct<start: int, end: int>>, text string",
    ).select("doc_id", n_words.alias("n_words"), "n_removed", "spans", "text")


def parse_block(
    block: Sequence[str], references: Iterable[Sequence[str]], window: int
) -> list[Span]:
    """Return the spans of ``block`` covered by windows found in a reference or earlier in it."""
    # Encode each word as one character so that ``str.find`` can search for word sequences.
    word_to_char = {
        word: chr(code) for code, word in enumerate(dict.fromkeys(block), start=1)
    }
    encoded = [
        "".join([word_to_char.get(word, "\0") for word in words])
        for words in (*references, block)
    ]
    text = "\0".join(encoded)
    block_offset = len(text) - len(block)

    def occurs_before(start: int, length: int) -> bool:
        end = start + length
        return end <= len(text) and text.find(text[start:end], 0, end - 1) >= 0

    def find_longest_factor_length(start: int) -> int:
        length, step = 1, 1
        while occurs_before(start, length + step):
            length, step = length + step, step * 2
        while step := step // 2:
            length += step * occurs_before(start, length + step)
        return length

    spans, start = [], block_offset
    while start + window <= len(text):
        end = start + find_longest_factor_length(start)
        if end - start >= window and occurs_before(start, window):
            spans.append((start, end))
        for window_start in range(max(start + 1, end - window + 1), end):
            if occurs_before(window_start, window):
                spans.append((window_start, window_start + window))
        start = end
    return _merge_spans(
        (start - block_offset, end - block_offset) for start, end in spans
    )


def _find_candidate_blocks(texts: DataFrame, window: int, block_size: int) -> DataFrame:
    """Return the ``document``, ``start`` and ``text`` of blocks with repeated minimizers."""
    keyed_texts = texts.withColumn("owner", F.col("document.text_hash"))

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            row_indices, *run_columns = _find_minimizer_runs(
                Words.split(chunk["text"]), window
            )
            yield [
                chunk["owner"].take(row_indices),
                np.bincount(row_indices)[row_indices],
                *run_columns,
            ]

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            row_indices, *block_columns = _split_into_blocks(
                Words.split(chunk["text"]), chunk["cleared"], window, block_size
            )
            yield [chunk["document"].take(row_indices), *block_columns]

    runs = map_batches(
        keyed_texts.select("owner", "text"),
        extract_runs,
        "owner long, n_runs int, minimizer long, run long",
    )
    # Aggregation preserves the location of a unique minimizer, avoiding a join on frequent ones.
    all_runs_unique = F.count("*") == F.max("n_runs")
    unique_runs = write_out(
        runs.groupBy("minimizer")
        .agg(
            F.count("*").alias("count"),
            *[F.max(name).alias(name) for name in ("owner", "n_runs", "run")],
        )
        .where(F.col("count") == 1)
        .repartition("owner")
        .groupBy("owner")
        .agg(
            all_runs_unique.alias("wholly"),
            F.when(~all_runs_unique, F.collect_list("run")).alias("cleared"),
        )
    )
    candidates = skew_join(keyed_texts, unique_runs, ["owner"], "left").where(
        "wholly IS NOT TRUE"
    )
    return map_batches(
        candidates.select("document", "text", "cleared"),
        extract_blocks,
        f"{_DOCUMENT_FIELD}, start int, text string",
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks and assign ``block`` IDs that increase in corpus order."""
    sort_keys = [
        F.col("document.doc_id").asc_nulls_last(),
        "document.text_hash",
        "start",
    ]
    sorted_blocks = write_out(blocks.distinct()).orderBy(*sort_keys)
    return write_out(sorted_blocks.withColumn("block", F.monotonically_increasing_id()))


def _find_reference_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Pair each ``block`` with the ``reference`` blocks where its repeated windows first occur."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            words = Words.split(chunk["text"])
            starts = words.window_starts(window)
            hashes = _compute_rolling_hashes(words, window)[starts]
            yield [chunk["block"].take(words.rows()[starts]), hashes.view(np.int64)]

    # Index only the first occurrence of identical blocks. It is its duplicates' only reference.
    canonical_blocks = write_out(
        blocks.groupBy("text").agg(F.min("block").alias("block"))
    )
    text_hash = F.xxhash64("text").alias("hash")
    duplicate_blocks = skew_join(
        blocks.select("block", text_hash),
        canonical_blocks.select(F.col("block").alias("reference"), text_hash),
        ["hash"],
    ).where(F.col("reference") < F.col("block"))
    windows = map_batches(canonical_blocks, hash_windows, "block long, hash long")
    window_index = (
        windows.groupBy("hash")
        .agg(F.min("block").alias("reference"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    window_matches = (
        skew_join(windows, window_index, ["hash"])
        .select("block", "reference")
        .distinct()
    )
    return window_matches.union(duplicate_blocks.select("block", "reference"))


def _find_duplicate_spans(
    blocks: DataFrame, references: DataFrame, window: int
) -> DataFrame:
    """Parse the blocks and collect the duplicate ``spans`` per ``document``. Spans may overlap."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            row_indices, spans = [], []
            for row_index, block in enumerate(
                chunk.drop_columns("document").to_pylist()
            ):
                reference_words = [
                    reference.split(" ") for reference in block["earlier"]
                ]
                for start, end in parse_block(
                    block["text"].split(" "), reference_words, window
                ):
                    row_indices.append(row_index)
                    spans.append([block["start"] + start, block["start"] + end])
            yield [chunk["document"].take(pa.array(row_indices, pa.int64())), spans]

    reference_texts = blocks.select(F.col("block").alias("reference"), "text")
    other_block_text = F.when(F.col("reference") != F.col("block"), F.col("text"))
    references_by_block = (
        skew_join(references, reference_texts, ["reference"])
        .groupBy("block")
        .agg(F.collect_list(other_block_text).alias("earlier"))
    )
    duplicate_spans = map_batches(
        blocks.join(references_by_block, "block"),
        parse_batches,
        f"{_DOCUMENT_FIELD}, span array<int>",
    )
    return duplicate_spans.groupBy("document").agg(
        F.collect_list("span").alias("spans")
    )


def _compute_rolling_hashes(words: Words, width: int) -> np.ndarray:
    """Hash the ``width`` words starting at each index, ignoring text boundaries."""
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    for step in _doubling_shifts(width):
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width``, at most doubling it each step."""
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step


def _find_minimizer_runs(words: Words, window: int) -> list[np.ndarray]:
    """Return the row index, minimizer and code per run of windows sharing a minimizer position.

    A window's minimizer is its leftmost n-gram with the lowest hash, where n is two fifths of the
    window size. A run is encoded as ``first window position * window + (run length - 1)``.
    """
    ngram_size = max(1, window * 2 // 5)
    minimizers = ngram_hashes = _compute_rolling_hashes(words, ngram_size)
    for step in _doubling_shifts(window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = words.window_starts(window)
    positions = words.positions()[starts]
    prev_minimizers = minimizers[starts - 1]
    minimizer_changed = (prev_minimizers != minimizers[starts]) | (
        prev_minimizers == ngram_hashes[starts - 1]
    )
    run_starts = np.flatnonzero((positions == 0) | minimizer_changed)
    run_codes = (
        positions[run_starts] * window + np.diff(run_starts, append=len(starts)) - 1
    )
    return [
        words.rows()[starts[run_starts]],
        minimizers[starts[run_starts]].view(np.int64),
        run_codes,
    ]


def _split_into_blocks(
    words: Words, unique_runs: pa.ListArray, window: int, block_size: int
) -> list:
    """Return the row index, start and text of blocks covering all windows not in ``unique_runs``."""
    row_indices = pc.list_parent_indices(unique_runs).to_numpy()
    run_starts, extra_windows = np.divmod(unique_runs.flatten().to_numpy(), window)
    is_candidate = np.zeros(len(words.codes), bool)
    is_candidate[words.window_starts(window)] = True
    is_candidate[
        _concat_ranges(words.offsets[row_indices] + run_starts, extra_windows + 1)
    ] = False

    starts = np.flatnonzero(is_candidate)
    positions = words.positions()[starts]
    block_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) > 1) | (positions % block_size == 0)
    )
    lengths = np.diff(block_starts, append=len(starts)) + window - 1
    block_words = words.distinct.take(
        words.codes[_concat_ranges(starts[block_starts], lengths)]
    )
    block_texts = pc.binary_join(
        to_list_array(block_words, lengths_to_offsets(lengths)), " "
    )
    return [words.rows()[starts[block_starts]], positions[block_starts], block_texts]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    return "".join(
        "".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
