"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

    P(token | h) = P(class | h) * P(subclass | class, h) * P(slot | subclass, h)
                   * P(token | slot, h)

There are ten classes, each with ten subclasses of ten slots. The most frequent tokens get dedicated
slots; the others are hashed to shared slots by their last two bytes, a strong signal for language,
inflection and punctuation. Below a shared slot, Huffman trees provide a leaf for each training
token. Each node on the path is a softmax over hashed n-gram and skip-gram features of the history
``h``, on top of a prior from add-0.5 smoothed corpus counts. The first three levels also use the
same features over the history's slots, which remain informative after a rare or unseen word.

Tasks receive the most frequent tokens and a fixed-size weight table. The weights are trained by
iterative parameter mixing (McDonald, Hall and Mann, 2010): tasks run minibatch gradient descent
over their partitions from the same initial weights, and Spark averages their updates.

The rest of the vocabulary grows with the corpus, so it stays in a DataFrame. Within a task, a rare
token's path ends at a bucket. Each bucket has its own tree and weights, with an extra leaf for
out-of-vocabulary (OOV) words. Rare tokens and their features are shuffled by bucket for training
and scoring.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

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
from shortfall.llm.huffman import Forest
from shortfall.storage import write_out

# Words never contain spaces, so the end token cannot collide with a real word.
END = " "

_BRANCHING_FACTOR = 10
_TREE_DEPTH = 3
_SLOTS = _BRANCHING_FACTOR**_TREE_DEPTH
_DEDICATED_SLOTS = _SLOTS // 2
_BOS_SLOT = _SLOTS
_MINIBATCH_SIZE = 2048
# Larger chunks amortize work that is done once per distinct word.
_LARGE_CHUNK_BYTES = 6 * 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Updates are quantized to integer multiples of this step so that their sums are order-independent.
_QUANTIZATION_STEP = 2**-8
# Number of weight rows per compressed block of a task's update.
_BLOCK_ROWS = 1024
# Rare tokens are shuffled as one payload row per chunk and bucket.
_BUCKET_PAYLOAD_SCHEMA = "bucket int, tokens array<string>, features binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language model.

    Each feature lists the distances of the preceding tokens it combines: ``(1, 2)`` is a trigram
    and ``(3,)`` skips two tokens. Each of the ``steps`` trains on a separate shard, so every
    document is used once. ``table_bits`` sizes the per-task weight table (10 MiB by default).
    ``shipped_tokens`` limits the vocabulary sent to tasks, and the rest is hashed into buckets of
    about ``bucket_tokens`` occurrences. Both affect the tree structure, but neither drops tokens.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    steps: int = 2
    learning_rate: float = 0.2
    table_bits: int = 18
    shipped_tokens: int = 2**18
    bucket_tokens: int = 2**18


class SoftmaxBatch(NamedTuple):
    """Softmax output for one minibatch of tokens.

    ``rows`` holds weight row indices by feature and token. ``odds`` holds unnormalized
    probabilities by token and outcome, and ``totals`` their per-token sums. ``observed`` holds the
    flat indices of the observed outcomes.
    """

    part: slice | np.ndarray
    rows: np.ndarray
    observed: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class SlotModel:
    """The part of the model that is sent to every task.

    The leaves of ``forest`` are the common tokens, followed by the ``n_buckets`` of each slot.
    """

    training: TrainingConfig
    common_tokens: pa.Array
    common_counts: np.ndarray
    slot_mass: np.ndarray
    n_buckets: np.ndarray
    forest: Forest
    weights: np.ndarray

    def copy(self) -> "SlotModel":
        """Return a copy with task-local weights. NumPy uses huge pages, which speeds up lookups."""
        return replace(self, weights=self.weights.copy())

    def identify(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's id and leaf. An id is the word's hash with slot digits appended."""
        distinct = tokens.distinct
        common_indices = (
            pc.index_in(self.common_tokens, distinct)
            .fill_null(len(distinct))
            .to_numpy()
        )
        ranks = np.full(len(distinct) + 1, -1)
        ranks[common_indices] = np.arange(len(common_indices))
        ranks = ranks[:-1]
        token_bytes = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(distinct)
        )
        hashes = (hashes >> np.uint64(11)).astype(np.int64)
        slots = np.where(
            (ranks >= 0) & (ranks < _DEDICATED_SLOTS), ranks, _shared_slots(distinct)
        )
        buckets = (
            lengths_to_offsets(self.n_buckets)[slots]
            + hashes % np.maximum(self.n_buckets, 1)[slots]
        )
        leaves = np.where(ranks >= 0, ranks, len(common_indices) + buckets)
        return (hashes * _SLOTS + slots).take(tokens.codes), leaves.take(tokens.codes)

    def predictions(
        self, ids: np.ndarray, positions: np.ndarray, leaves: np.ndarray | None = None
    ) -> Iterator[SoftmaxBatch]:
        """Lazily yield the softmax for each level and minibatch, using the latest weights.

        Covers the levels down to the tokens' slots, and on to their ``leaves`` if provided.
        """
        features = self.features(ids, positions)
        slots = (ids % _SLOTS).astype(np.uint32)
        all_features = np.concatenate([features, self.features(slots, positions)])
        for level in range(_TREE_DEPTH):
            prior = self.slot_mass.reshape(
                _BRANCHING_FACTOR**level, _BRANCHING_FACTOR, -1
            ).sum(axis=2, dtype=np.float32)
            path = slots // _BRANCHING_FACTOR ** (_TREE_DEPTH - 1 - level)
            parents = path // _BRANCHING_FACTOR
            keys = (
                all_features + (parents + _BRANCHING_FACTOR**level) * _HASH_MULTIPLIER
            )
            yield from _iter_softmax_batches(
                self.weights, keys, prior, parents, path - parents * _BRANCHING_FACTOR
            )
        if leaves is not None:
            yield from _iter_tree_softmax_batches(
                self.weights, features, self.forest, leaves
            )

    def features(
        self,
        ids: np.ndarray,
        positions: np.ndarray,
        indices: slice | np.ndarray = slice(None),
    ) -> np.ndarray:
        """Return context hashes, by feature and token, for the tokens at ``indices``."""
        words = ids.astype(np.uint32)
        positions = positions[indices]
        hashes = np.empty((len(self.training.features), len(positions)), np.uint32)
        for feature_index, distances in enumerate(self.training.features):
            hashes[feature_index] = (feature_index + 1) << 16
            for distance in distances:
                context = np.roll(words, distance)[indices]
                context[positions < distance] = _BOS_SLOT
                hashes[feature_index] = _mix_hashes(hashes[feature_index], context)
        return hashes


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds every training ``token`` with its ``count``.

    ``buckets`` holds each ``bucket`` of rare ``tokens`` with their ``counts`` and ``weights``.
    """

    slots: SlotModel
    buckets: DataFrame
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all rows, including duplicates. Empty input gives an empty model.

    A text's tokens are its ASCII-lowercased words plus one end token, so null and empty texts have
    one token. Ties in token count are broken lexicographically. The weights, but not the counts,
    depend on how ``docs`` is partitioned.
    """
    vocabulary = write_out(_count_tokens(docs.select("text")))
    max_common_tokens = max(config.shipped_tokens, _DEDICATED_SLOTS)
    top_tokens = _get_top_tokens(vocabulary, max_common_tokens)
    counts = top_tokens["count"].to_numpy()

    mass = np.zeros(_SLOTS)
    n_tokens = 0
    n_distinct = 0
    mass[_DEDICATED_SLOTS:] = 0.5
    slot_stats = vocabulary.groupBy("slot").agg(F.sum("count"), F.count("*"))
    for slot, tokens, distinct in slot_stats.collect():
        mass[slot] += tokens + 0.5 * distinct
        n_tokens = n_tokens + tokens
        n_distinct = n_distinct + distinct
    dedicated_mass = counts[:_DEDICATED_SLOTS] + 0.5
    mass[: len(dedicated_mass)] = dedicated_mass
    np.subtract.at(
        mass, top_tokens["slot"].to_numpy()[:_DEDICATED_SLOTS], dedicated_mass
    )

    slots = top_tokens["slot"].to_numpy().copy()
    slots[: len(dedicated_mass)] = np.arange(len(dedicated_mass))
    rare_mass = mass - np.bincount(slots, counts + 0.5, _SLOTS)
    n_buckets = np.ceil(rare_mass / config.bucket_tokens).astype(np.int64)
    bucket_slots = np.repeat(np.arange(_SLOTS), n_buckets)
    forest = Forest.grow(
        np.concatenate([slots, bucket_slots]),
        np.concatenate(
            [counts + 0.5, rare_mass[bucket_slots] / n_buckets[bucket_slots]]
        ),
        _BRANCHING_FACTOR,
    )

    weights = np.zeros((2**config.table_bits, _BRANCHING_FACTOR), np.float32)
    tokens = top_tokens["token"].combine_chunks()
    model = SlotModel(config, tokens, counts, mass, n_buckets, forest, weights)
    for step in range(config.steps):
        shard = docs.where(F.pmod(F.xxhash64("doc_id"), config.steps) == step)
        model = replace(
            model,
            weights=model.weights + _compute_mean_update(shard.select("text"), model),
        )
    buckets = write_out(_fit_buckets(docs.select("text"), model))
    return LanguageModel(
        model, buckets, vocabulary.select("token", "count"), n_tokens, n_distinct
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and the log-likelihood of its full text.

    ``n_tokens`` counts its tokens and ``n_known`` those seen in training. ``score`` is its log10
    probability under the model, and ``base_score`` under an add-0.5 smoothed unigram baseline. Null
    and empty texts contain only the end token. Rows are scored independently even if their ids are
    null or duplicated, and other columns are ignored.
    """
    slot_model = model.slots

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = slot_model.copy()
        for chunk in chunk_text_batches(batches, _LARGE_CHUNK_BYTES):
            doc_scores, payloads = _score_chunk(chunk, local_model)
            yield doc_scores + [[None] * len(chunk)] * len(payloads)
            yield [[None] * len(payloads[0])] * len(doc_scores) + payloads

    partial_results = write_out(
        map_batches(
            docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"),
            score_partition,
            "row long, doc_id long, n_tokens long, log_paths double, log_counts double, "
            f"{_BUCKET_PAYLOAD_SCHEMA}, rows array<long>, size long",
        )
    )
    doc_scores = partial_results.where(F.col("row").isNotNull())
    rare_scores = _score_buckets(
        partial_results.where(F.col("bucket").isNotNull()), model
    )
    log_total = math.log10(model.n_tokens + 0.5 * (model.n_distinct + 1))
    n_oov = F.coalesce("n_new", F.lit(0))
    log_counts = (
        F.col("log_counts")
        + F.coalesce("rare_counts", F.lit(0))
        + n_oov * math.log10(0.5)
    )
    return doc_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_oov).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_paths") + F.coalesce("rare_paths", F.lit(0))).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    product = (hashes + values) * _HASH_MULTIPLIER
    return (product ^ (product >> np.uint32(15))) * _HASH_MULTIPLIER


def _shared_slots(tokens: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(tokens.cast(pa.binary()), -2).dictionary_encode()
    suffix_values = np.array(
        [int.from_bytes(suffix) for suffix in suffixes.dictionary.to_pylist()],
        np.uint32,
    )
    slots = _DEDICATED_SLOTS + (
        _mix_hashes(suffix_values, np.uint32(1)) >> np.uint32(16)
    ) % (_SLOTS - _DEDICATED_SLOTS)
    return slots[suffixes.indices.to_numpy()]


def _iter_softmax_batches(
    weights: np.ndarray,
    keys: np.ndarray,
    prior: np.ndarray,
    nodes: np.ndarray,
    branches: np.ndarray,
) -> Iterator[SoftmaxBatch]:
    """Yield one level's softmax minibatches, given the tokens' ``nodes`` and observed ``branches``.

    Logits are added to the log of the unigram ``prior``, so zero weights reproduce the prior.
    """
    shift = np.uint32(33 - len(weights).bit_length())
    row_starts = np.arange(_MINIBATCH_SIZE) * _BRANCHING_FACTOR
    ones = np.ones(_BRANCHING_FACTOR, np.float32)
    for start in range(0, len(nodes), _MINIBATCH_SIZE):
        batch_slice = slice(start, start + _MINIBATCH_SIZE)
        rows = (keys[:, batch_slice] >> shift).astype(np.intp)
        odds = weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            odds += weights.take(feature_rows, axis=0)
        np.exp(np.clip(odds, -30, 30, out=odds), out=odds)
        odds *= prior.take(nodes[batch_slice], axis=0)
        yield SoftmaxBatch(
            batch_slice,
            rows,
            row_starts[: len(odds)] + branches[batch_slice],
            odds,
            odds @ ones,
        )


def _iter_tree_softmax_batches(
    weights: np.ndarray, features: np.ndarray, forest: Forest, leaves: np.ndarray
) -> Iterator[SoftmaxBatch]:
    for active_indices, nodes, branches in forest.climb(leaves):
        keys = features.take(active_indices, axis=1)
        keys += (nodes.astype(np.uint32) + _SLOTS) * _HASH_MULTIPLIER
        for softmax in _iter_softmax_batches(
            weights, keys, forest.masses, nodes, branches
        ):
            yield softmax._replace(part=active_indices[softmax.part])


def _compute_log_probs(
    predictions: Iterator[SoftmaxBatch], n_tokens: int
) -> np.ndarray:
    log_probs = np.zeros(n_tokens)
    for softmax in predictions:
        log_probs[softmax.part] += np.log10(
            softmax.odds.take(softmax.observed) / softmax.totals
        )
    return log_probs


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches, _LARGE_CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            yield [
                tokens.distinct,
                _shared_slots(tokens.distinct),
                np.bincount(tokens.codes),
            ]

    partial_counts = map_batches(
        texts, count_partition, "token string, slot int, count long"
    )
    return partial_counts.groupBy("token", "slot").agg(F.sum("count").alias("count"))


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` tokens by count, using a histogram to prune most before sorting."""
    magnitude = F.length(F.bin("count"))
    min_magnitude, n_candidates = 0, 0
    for min_magnitude, bin_count in sorted(
        vocabulary.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (n_candidates := n_candidates + bin_count) >= limit:
            break
    candidates = vocabulary.where(magnitude >= min_magnitude)
    return candidates.orderBy(F.desc("count"), "token").limit(limit).toArrow()


def _compute_mean_update(texts: DataFrame, model: SlotModel) -> np.ndarray:
    """Average each weight row's delta across tasks, weighted by how often each task used it."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = model.copy()
        usage_counts = np.zeros(len(local_model.weights), np.uint32)
        for chunk in chunk_text_batches(batches, _LARGE_CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            ids, leaves = local_model.identify(tokens)
            predictions = local_model.predictions(ids, tokens.positions(), leaves)
            _apply_gradient_updates(
                predictions, local_model.weights, usage_counts, local_model.training
            )
        starts = np.unique(np.flatnonzero(usage_counts) // _BLOCK_ROWS) * _BLOCK_ROWS
        packed = []
        for start in starts:
            block = slice(start, start + _BLOCK_ROWS)
            delta = np.rint(
                (local_model.weights[block] - model.weights[block]) / _QUANTIZATION_STEP
            )
            packed.append(_pack_update(usage_counts[block], delta.astype(np.int32)))
        yield [starts, packed]

    def average_updates(updates: pa.Table) -> pa.Table:
        total_counts = weighted_sum = 0
        for packed in updates["update"]:
            usage_counts, delta = _unpack_update(packed.as_py())
            total_counts = total_counts + usage_counts
            weighted_sum = weighted_sum + delta * usage_counts[:, None]
        means = (weighted_sum / np.maximum(total_counts, 1)[:, None]).astype(np.float32)
        return pa.table({"start": updates["start"][:1], "means": [means.tobytes()]})

    updates = map_batches(texts, train_partition, "start int, update binary")
    mean_updates = updates.groupBy("start").applyInArrow(
        average_updates, "start int, means binary"
    )
    update = np.zeros_like(model.weights)
    # Materializing the means frees this step's shuffle data before the next step begins.
    for start, means in write_out(mean_updates).collect():
        update[start : start + _BLOCK_ROWS] = np.frombuffer(means, np.float32).reshape(
            -1, _BRANCHING_FACTOR
        )
    return update * np.float32(_QUANTIZATION_STEP)


def _pack_update(usage_counts: np.ndarray, delta: np.ndarray) -> bytes:
    """Compress an update losslessly. Zigzag encoding leaves most high-order bytes zero."""
    zigzag = ((delta << 1) ^ (delta >> 31)).view(np.uint32)
    values = np.concatenate([usage_counts, zigzag.ravel()])
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    byte_planes = values.view(np.uint8).reshape(-1, 4).T
    return compressor.compress(byte_planes.tobytes()) + compressor.flush()


def _unpack_update(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress an update into each weight row's usage count and deltas."""
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    values = byte_planes.T.ravel().view(np.uint32).astype(np.int64)
    usage_counts, zigzag = np.split(values, [len(values) // (_BRANCHING_FACTOR + 1)])
    return usage_counts, ((zigzag >> 1) ^ -(zigzag & 1)).reshape(-1, _BRANCHING_FACTOR)


def _apply_gradient_updates(
    predictions: Iterator[SoftmaxBatch],
    weights: np.ndarray,
    usage_counts: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Run gradient descent on the log loss, updating ``weights`` and ``usage_counts`` in place.

    A row's step size decays with the square root of its cumulative usage count. It is also damped
    by its count within the minibatch, so a text of one repeated word cannot cause a large update.
    """
    # Scatter-add cost is per element, so a complex view updates two weights in one operation.
    columns = weights.view(np.complex64).T
    for _, rows, observed, odds, totals in predictions:
        gradient = np.einsum("ij,i->ij", odds, 1 / totals)
        gradient.ravel()[observed] -= 1
        flat_rows = rows.ravel()
        previous_counts = usage_counts.take(flat_rows)
        np.add.at(usage_counts, flat_rows, np.uint32(1))
        total_counts = usage_counts.take(flat_rows)
        damping = np.sqrt(total_counts, dtype=np.float32) / config.learning_rate
        damping += (total_counts - previous_counts).astype(np.float32) / 2
        # Duplicate each step size to cover both weights in a pair.
        steps = (
            (np.complex64(-1 - 1j) * (1 / damping))
            .view(np.float32)
            .reshape(len(rows), -1)
        )
        column_gradients = np.ascontiguousarray(gradient.view(np.complex64).T).view(
            np.float32
        )
        for column, column_gradient in zip(columns, column_gradients):
            np.add.at(
                column, flat_rows, (steps * column_gradient).ravel().view(np.complex64)
            )


def _score_chunk(chunk: pa.RecordBatch, model: SlotModel) -> tuple[list, list]:
    """Return partial scores per text and the bucket payloads needed to score the rare tokens."""
    tokens = _tokenize(chunk["text"])
    ids, leaves = model.identify(tokens)
    log_paths = _compute_log_probs(
        model.predictions(ids, tokens.positions(), leaves), len(ids)
    )
    log_counts = np.append(np.log10(model.common_counts + 0.5), 0).take(
        leaves, mode="clip"
    )
    sums = [tokens.lengths, tokens.totals(log_paths), tokens.totals(log_counts)]
    payloads, rare_indices, offsets = _pack_bucket_payloads(tokens, ids, leaves, model)
    rows = to_list_array(chunk["row"].take(tokens.rows()[rare_indices]), offsets)
    return [chunk["row"], chunk["doc_id"], *sums], [*payloads, rows, np.diff(offsets)]


def _pack_bucket_payloads(
    tokens: Words, ids: np.ndarray, leaves: np.ndarray, model: SlotModel
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return a chunk's bucket payloads, the indices of their tokens, and the payload offsets."""
    rare_indices = np.flatnonzero(leaves >= len(model.common_tokens))
    rare_indices = rare_indices[np.argsort(leaves[rare_indices], kind="stable")]
    buckets, sizes = np.unique(
        leaves[rare_indices] - len(model.common_tokens), return_counts=True
    )
    offsets = lengths_to_offsets(sizes)
    features = model.features(ids, tokens.positions(), rare_indices).T
    packed = [features[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    token_lists = to_list_array(
        tokens.distinct.take(tokens.codes[rare_indices]), offsets
    )
    return [buckets, token_lists, packed], rare_indices, offsets


def _unpack_bucket_payloads(payloads: pa.Table) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.list_flatten(payloads["tokens"]).combine_chunks()
    features = np.frombuffer(b"".join(payloads["features"].to_pylist()), np.uint32)
    return tokens, np.ascontiguousarray(features.reshape(len(tokens), -1).T)


def _build_bucket_tree(counts: np.ndarray) -> Forest:
    """Build a Huffman tree with a leaf per token in the bucket and a final leaf for OOV words."""
    return Forest.grow(
        np.zeros(len(counts) + 1, np.intp),
        np.append(counts, 0) + 0.5,
        _BRANCHING_FACTOR,
    )


def _fit_buckets(texts: DataFrame, model: SlotModel) -> DataFrame:
    """Train each bucket on all occurrences of its tokens, so no parameter mixing is needed."""
    config = model.training
    lookup_model = replace(model, weights=model.weights[:0])

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches, _LARGE_CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            yield _pack_bucket_payloads(
                tokens, *lookup_model.identify(tokens), lookup_model
            )[0]

    def fit_bucket(payloads: pa.Table) -> pa.Table:
        # Sort so that the weights do not depend on shuffle order.
        tokens, features = _unpack_bucket_payloads(payloads.sort_by("features"))
        encoded = tokens.dictionary_encode()
        leaves = encoded.indices.to_numpy()
        counts = np.bincount(leaves)
        weights = np.zeros(
            (2 ** max(10, len(leaves).bit_length() - 2), _BRANCHING_FACTOR), np.float32
        )
        predictions = _iter_tree_softmax_batches(
            weights, features, _build_bucket_tree(counts), leaves
        )
        _apply_gradient_updates(
            predictions, weights, np.zeros(len(weights), np.uint32), config
        )
        offsets = np.array([0, len(counts)])
        return pa.table(
            {
                "bucket": payloads["bucket"][:1],
                "tokens": to_list_array(encoded.dictionary, offsets),
                "counts": to_list_array(counts, offsets),
                "weights": [weights.astype(np.float16).tobytes()],
            }
        )

    schema = "bucket int, tokens array<string>, counts array<long>, weights binary"
    return (
        map_batches(texts, emit_payloads, _BUCKET_PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(fit_bucket, schema)
    )


def _score_buckets(payloads: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate rare tokens per ``row``: OOV count, log-count sum and log-probability sum."""

    def score_bucket(bucket_payloads: pa.Table, bucket: pa.Table) -> pa.Table:
        tokens, features = _unpack_bucket_payloads(bucket_payloads)
        train_counts = log_paths = np.zeros(len(tokens))
        if len(bucket):
            counts = bucket["counts"][0].values.to_numpy()
            weights = np.frombuffer(bucket["weights"][0].as_py(), np.float16)
            weights = weights.astype(np.float32).reshape(-1, _BRANCHING_FACTOR)
            token_indices = pc.index_in(tokens, bucket["tokens"][0].values)
            leaves = token_indices.fill_null(len(counts)).to_numpy()
            predictions = _iter_tree_softmax_batches(
                weights, features, _build_bucket_tree(counts), leaves
            )
            train_counts = np.append(counts, 0)[leaves]
            log_paths = _compute_log_probs(predictions, len(leaves))
        return pa.table(
            {
                "row": pc.list_flatten(bucket_payloads["rows"]).combine_chunks(),
                "n_new": (train_counts == 0).astype(np.int32),
                "rare_counts": np.where(
                    train_counts > 0, np.log10(train_counts + 0.5), 0
                ),
                "rare_paths": log_paths,
            }
        )

    # A word that was rare in training may be frequent now, so salt hot buckets to avoid skew.
    n_salts = F.ceil(F.sum("size") / (2 * model.slots.training.bucket_tokens))
    salt_counts = F.broadcast(payloads.groupBy("bucket").agg(n_salts.alias("n_parts")))
    salt = F.pmod(F.xxhash64(F.col("rows")[0]), "n_parts").alias("part")
    salted_payloads = payloads.join(salt_counts, "bucket").select(
        "bucket", salt, "tokens", "features", "rows"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    replicated_buckets = model.buckets.join(salt_counts, "bucket").withColumn(
        "part", all_salts
    )
    token_scores = (
        salted_payloads.groupBy("bucket", "part")
        .cogroup(replicated_buckets.groupBy("bucket", "part"))
        .applyInArrow(
            score_bucket, "row long, n_new int, rare_counts double, rare_paths double"
        )
    )
    return token_scores.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in token_scores.columns[1:]]
    )
