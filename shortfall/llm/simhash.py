"""Near-duplicate detection with SimHash (Charikar, STOC 2002), blocking on segment bit counts.

A fingerprint is split into segments, whose set-bit counts are the coordinates of a point. Flipping
a bit moves the point one step along one axis, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

The range join uses grids of unit cells. Points within distance ``d`` differ on at most ``d`` axes.
The axes are grouped and each grid excludes ``d`` groups, so such points share a cell in at least
one grid. Within a cell, pairs are filtered by Manhattan distance and verified by Hamming distance.

Fingerprints are deduplicated before the join. To limit skew, an oversized cell is split into tiles
that are compared pairwise across tasks. Tasks return spanning trees instead of all matching edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.batches import (
    Words,
    to_list_array,
    map_batches,
    slice_by_size,
    chunk_text_batches,
)
from shortfall.llm.columns import DOCUMENT_KEY_TYPE, document_key, unique_column_name
from shortfall.operators.graph import with_component
from shortfall.operators.joins import skew_join
from shortfall.storage import write_out

_SEED = 42
_MEMBERS_PER_BATCH = 200_000


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` and ``max_distance`` define near duplicates; the rest only affect performance.
    The defaults give 20 grids, in which three in a million unrelated pairs share a cell. Eight
    ``axis_groups`` give 56 grids and twenty times fewer such pairs, which suits billions of texts.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    axis_groups: int = 6
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not self.max_distance < self.axis_groups <= 64 // self.segment_bits:
            raise ValueError(
                "axis_groups must exceed max_distance, but not the number of segments"
            )

    def grids(self) -> list[int]:
        """Return one signed 64-bit mask per grid, selecting the segments used as its axes."""
        groups = range(self.axis_groups)
        width = self.segment_bits
        masks = [
            sum(
                1 << bit
                for bit in range(64)
                if bit // width % self.axis_groups not in excluded
            )
            for excluded in combinations(groups, self.max_distance)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest ID in the row's connected component of near duplicates,
    including its own; it is null only if all those IDs are null. Texts are processed in full, with
    ASCII letters lowercased. A text shorter than a shingle is treated as a single shingle. Null and
    empty texts have fingerprint 0 and are matched like any other. A bit set in exactly half the
    shingle hashes is 0. Duplicate rows get the same result, and other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, config)
    members, representatives = _find_components(fingerprints, config)
    representative_lookup = skew_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return skew_join(fingerprints, representative_lookup, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID.

    All columns are preserved. Null IDs sort last, and ties are broken by a hash of the text.
    """
    join_key = unique_column_name(docs, "document")
    _, representatives = _find_components(_fingerprint_documents(docs, config), config)
    # Match the stored key type up front so the join needs no cast and reuses the texts' shuffle.
    return (
        docs.withColumn(join_key, document_key().cast(DOCUMENT_KEY_TYPE))
        .dropDuplicates([join_key])
        .join(
            representatives.select(F.col("leader").alias(join_key)),
            join_key,
            "left_semi",
        )
        .drop(join_key)
    )


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            group_sizes = pc.list_value_length(batch["members"]).to_numpy()
            for batch_slice in slice_by_size(group_sizes, _MEMBERS_PER_BATCH):
                yield _build_spanning_forest(
                    batch["members"][batch_slice], config.max_distance
                )

    return map_batches(
        _build_candidate_groups(fingerprints, config), generate_edges, "a long, b long"
    )


def _fingerprint_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Compute each row's ``document`` key and ``fingerprint``."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            yield [
                chunk["document"],
                _compute_fingerprints(chunk["text"], config.shingle_words),
            ]

    texts = docs.select(document_key().alias("document"), "text")
    return write_out(
        map_batches(
            texts,
            fingerprint_batches,
            f"document {DOCUMENT_KEY_TYPE}, fingerprint long",
        )
    )


def _find_components(
    fingerprints: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component`` and each component's representative."""
    rank = F.struct(F.col("document.doc_id").isNull().alias("is_anonymous"), "document")
    distinct_fingerprints = write_out(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    members = write_out(
        with_component(
            distinct_fingerprints,
            "fingerprint",
            find_spanning_edges(distinct_fingerprints, config),
        )
    )
    return members, members.groupBy("component").agg(
        F.min("rank")["document"].alias("leader")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(pc.ascii_lower(texts))
    flat_words = words.distinct.take(words.codes)
    starts = words.window_starts(shingle_words)
    short_rows = np.flatnonzero((words.lengths > 0) & (words.lengths < shingle_words))
    shingles = pa.concat_arrays(
        [
            pc.binary_join_element_wise(
                *[flat_words.take(starts + i) for i in range(shingle_words)], " "
            ),
            pc.binary_join(
                to_list_array(flat_words, words.offsets).take(short_rows), " "
            ),
        ]
    )
    rows = np.concatenate([words.rows()[starts], short_rows])
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), "<u8", len(rows)
    )

    # A histogram per byte of the hash counts eight bit positions at once.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _encode_segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its set-bit count.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    one = F.lit(1).cast("long")

    def encode_segment(shift: int) -> Column:
        count = F.bit_count(
            F.shiftright(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(F.call_function("shiftleft", one, count) - 1, shift)

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(encode_segment, range(0, 64, segment_bits)),
    )


def _build_candidate_groups(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build lists of ``members`` to compare: a whole cell, or two tiles of an oversized cell."""
    grid_masks = F.array(*[F.lit(mask).cast("long") for mask in config.grids()])
    points = fingerprints.select(
        "fingerprint",
        _encode_segment_counts(F.col("fingerprint"), config.segment_bits).alias(
            "point"
        ),
    )
    cell_assignments = points.select(
        "*", F.posexplode(grid_masks).alias("grid", "axes")
    ).select(
        "fingerprint",
        "point",
        "grid",
        F.col("point").bitwiseAND(F.col("axes")).alias("cell"),
    )
    n_tiles = F.ceil(F.col("count") / config.tile_size)
    candidate_cells = (
        cell_assignments.groupBy("grid", "cell").count().where(F.col("count") > 1)
    )
    return (
        skew_join(cell_assignments, candidate_cells, ["grid", "cell"])
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .where((F.col("tile") != F.col("other")) | (n_tiles == 1))
        .groupBy("grid", "cell", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.collect_list(F.struct("fingerprint", "point")).alias("members"))
        .select("members")
    )


def _build_spanning_forest(
    candidate_groups: pa.ListArray, max_distance: int
) -> list[np.ndarray]:
    """Return edges from each non-root fingerprint to the root of its connected component.

    All pairs in a group are checked by comparing members at increasing offsets.
    """
    members = candidate_groups.flatten()
    fingerprints, points = (
        members.field(name).to_numpy().view(np.uint64) for name in members.type.names
    )
    group_sizes = pc.list_value_length(candidate_groups).to_numpy()
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = []
    n_pending = 0
    left = np.arange(len(fingerprints))
    for offset in range(1, group_sizes.max()):
        left = left[left + offset < group_ends[left]]
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        pending_edges.append([node_indices[matches], node_indices[matches + offset]])
        n_pending += len(matches)
        if n_pending > len(nodes) or offset == group_sizes.max() - 1:
            roots = _union_sets(roots, *np.hstack(pending_edges))
            pending_edges = []
            n_pending = 0
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return every node's union-find root after merging the sets of each ``a[i]`` and ``b[i]``."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
