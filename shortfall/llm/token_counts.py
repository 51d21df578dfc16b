"""Count WordPiece tokens in linear time (Song et al., Fast WordPiece Tokenization, EMNLP 2021).

WordPiece tokenizers use greedy longest-match-first tokenization. Here the vocabulary is a trie in
which each node stores a failure link (where matching resumes after a mismatch) and the number of
pieces emitted by following it. This avoids both backtracking and materializing the pieces.

Tasks run the automaton once per distinct word in a chunk of texts. No shuffle is required.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shortfall.llm.batches import Words, map_batches, chunk_text_batches

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START = " "
_CHUNK_BYTES = 12 * 2**20
_NO_MATCH = -1


class PieceCounter:
    """Counts the pieces in a word using greedy longest-match tokenization."""

    def __init__(self, pieces: Iterable[str]) -> None:
        """Build the trie. Word-initial pieces start with a space; all others are continuations."""
        self._children: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._links = [_NO_MATCH] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = 0, 1
                else:
                    self._links[node], pop_count = self._advance(
                        self._links[parent], char
                    )
                    self._popped[node] = self._popped[parent] + pop_count

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a vocabulary that marks continuation pieces with ``prefix``."""
        return cls(
            (
                piece.removeprefix(prefix)
                if piece.startswith(prefix)
                else _WORD_START + piece
            )
            for piece in pieces
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceCounter":
        """Build a counter from a SentencePiece model's regular pieces; U+2581 starts a word."""
        model = SentencePieceProcessor(model_file=path)
        return cls(
            model.id_to_piece(token_id).replace("▁", _WORD_START)
            for token_id in range(len(model))
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        )

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if greedy matching cannot tokenize the word."""
        node, n_pieces = self._advance(0, _WORD_START + word)
        while node > 0:
            node, n_pieces = self._links[node], n_pieces + self._popped[node]
        return 0 if node == _NO_MATCH else n_pieces

    def _insert(self, piece: str) -> int:
        node = 0
        for char in piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _advance(self, node: int, chars: str) -> tuple[int, int]:
        """Consume ``chars`` and return the resulting node and the number of pieces emitted."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        n_pieces = 0
        for char in chars:
            while node != _NO_MATCH and char not in children[node]:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
            if node == _NO_MATCH:
                break
            node = children[node][char]
        return node, n_pieces


def count_tokens(
    docs: DataFrame, counter: PieceCounter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are split on ASCII whitespace and may be of any length. A word that cannot be tokenized
    is unknown and counts as one token. Null and empty texts have counts of 0. Rows are not
    deduplicated, ``keep`` columns may be null, and all other columns are ignored.
    """

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            words = Words.split(chunk["text"])
            counts_by_code = np.fromiter(
                map(counter.count, words.distinct.to_pylist()), np.int32
            )
            piece_counts = counts_by_code[words.codes]
            n_unknown = words.totals(piece_counts == 0)
            yield [
                chunk["kept"],
                words.lengths,
                words.totals(piece_counts) + n_unknown,
                n_unknown,
            ]

    texts = docs.select(F.struct(*keep).alias("kept"), "text")
    schema = ", ".join(
        [
            texts.select("kept").schema.toDDL(),
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    return map_batches(texts, count_batch_tokens, schema).select(
        "kept.*", *COUNT_COLUMNS
    )


def token_totals(
    docs: DataFrame, counter: PieceCounter, by: Sequence[str]
) -> DataFrame:
    """Return ``n_docs`` and the ``count_tokens`` sums grouped by ``by``, including null keys."""
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return (
        count_tokens(docs, counter, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_docs"), *sums)
    )
