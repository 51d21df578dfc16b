"""Byte-pair encoding (BPE) and decoding, with shared prefixes encoded once.

Dropping the last token of a string's encoding gives the encoding of a prefix (Berglund and van der
Merwe, 2023). The only state needed is therefore the last token of each prefix, which can be derived
from shorter prefixes. Each task builds a trie of the distinct words in a chunk of texts and
traverses it depth-first, computing one last token per node. Arrow then gathers the per-word token
ids into per-text sequences. No shuffle is required.
"""

import json
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shortfall.llm.batches import (
    Words,
    to_list_array,
    map_batches,
    slice_by_size,
    chunk_text_batches,
)
from shortfall.llm.columns import constant_array

# Larger input chunks re-encode fewer words; output is emitted in smaller batches.
_CHUNK_BYTES = 12 * 2**20
_ITEMS_PER_BATCH = 200_000

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Normalising printable Latin-1 only lowercases it, and all Unicode versions classify it the same.
_PRINTABLE_PATTERN = re.compile(r"[!-~\xa1-\xff]+")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte
    for byte in range(256)
    if not _PRINTABLE_PATTERN.match(chr(byte)) or byte == 0xAD
]
_BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# A symbol is a byte value, plus this offset for the last byte of a word.
_WORD_END_OFFSET = 256
# This byte never occurs in valid UTF-8, so it can safely mark special tokens.
_SPECIAL_MARKER = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """A lowercasing, byte-level BPE vocabulary with end-of-word suffixes."""

    spellings: list[str]
    symbol_tokens: list[int]
    merges: dict[tuple[int, int], int]
    special_tokens: dict[str, int]
    split_pattern: str
    text_rules: str

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` for unsupported tokenizers."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE with word ends"
            )
        ids = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_text = {token: text for text, token in (ids | special_tokens).items()}
        alphabet = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]
        symbols = [
            ids[char + suffix]
            for suffix in ("", model["end_of_word_suffix"])
            for char in alphabet
        ]
        merges = {
            (ids[left], ids[right]): ids[left + right]
            for left, right in model["merges"]
        }
        known_tokens = set(symbols)
        for pair, token in merges.items():
            if token in known_tokens or not known_tokens.issuperset(pair):
                raise ValueError(
                    f"Each merge in {path} must make a new token of earlier ones"
                )
            known_tokens.add(token)
        rules = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        token_strings = [id_to_text[token] for token in range(len(id_to_text))]
        pattern = steps[0]["pattern"]["Regex"]
        return cls(
            token_strings, symbols, merges, special_tokens, pattern, json.dumps(rules)
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text, returning its ``doc_id`` and token ``ids``.

    The ids match the ``tokenizers`` library. Special tokens are recognised in the text but never
    added. Null or empty text produces no ids. Rows are encoded independently even if ``doc_id``
    is null or duplicated, and other columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = _Encoder(vocabulary)
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            words = Words.split(chunk["text"])
            word_tokens = encoder.encode_words(words.distinct)
            word_codes = to_list_array(words.codes, words.offsets)
            for row_slice in slice_by_size(words.lengths, _ITEMS_PER_BATCH):
                yield [
                    chunk["doc_id"][row_slice],
                    _substitute(word_codes[row_slice], word_tokens),
                ]

    return map_batches(
        docs.select("doc_id", "text"), encode_partition, "doc_id long, ids array<int>"
    )


def with_decoded(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the space-joined token strings for each row's ``ids``.

    As in the ``tokenizers`` library for this vocabulary type, end-of-word suffixes and special
    tokens are preserved. Null and unknown ids are skipped; a null array decodes to an empty string.
    """
    token_strings = constant_array(vocabulary.spellings, "string")
    tokens = F.transform("ids", lambda token_id: F.get(token_strings, token_id))
    return encoded.withColumn("decoded", F.concat_ws(" ", tokens))


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rank = {
            token: rank for rank, token in enumerate(vocabulary.merges.values())
        }
        self._right_part = {
            token: right for (_, right), token in vocabulary.merges.items()
        }
        self._length = [1] * len(vocabulary.spellings)
        for (left, right), token in vocabulary.merges.items():
            self._length[token] = self._length[left] + self._length[right]
        self._rules = Tokenizer.from_str(vocabulary.text_rules)
        self._piece_or_line_end = regex.compile(f"\\n|{vocabulary.split_pattern}")
        special_tokens = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = f"({'|'.join(map(re.escape, special_tokens)) or ' '})"

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for words with no ASCII whitespace. A word may have multiple pieces."""
        word_pieces = self._split(words)
        distinct = word_pieces.flatten().unique().sort().to_numpy(zero_copy_only=False)
        trie = _build_trie(
            piece for piece in distinct if not piece.startswith(_SPECIAL_MARKER)
        )
        special_tokens = self._vocabulary.special_tokens.items()
        special_pieces = [
            (_SPECIAL_MARKER + text.encode(), [token]) for text, token in special_tokens
        ]
        pieces = []
        ids = array("i")
        offsets = array("i", [0])
        for piece, tokens in chain(special_pieces, self._walk(trie)):
            pieces.append(piece)
            ids.fromlist(tokens)
            offsets.append(len(ids))
        piece_indices = pc.index_in(
            word_pieces.flatten(), pa.array(pieces, pa.binary())
        )
        encodings = to_list_array(np.asarray(ids), np.asarray(offsets))
        return _substitute(
            to_list_array(piece_indices, word_pieces.offsets.to_numpy()), encodings
        )

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenize words into UTF-8 pieces, processing simple words in bulk."""
        is_simple = pc.and_not(
            pc.match_substring_regex(words, f"^{_PRINTABLE_PATTERN.pattern}$"),
            pc.match_substring_regex(words, self._special),
        ).to_numpy(zero_copy_only=False)
        lines = "\n".join(
            [*words.filter(is_simple).to_numpy(zero_copy_only=False), ""]
        ).lower()
        matches = pa.array(self._piece_or_line_end.findall(lines), pa.binary())
        is_end = pc.equal(matches, b"\n").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_end)
        simple = to_list_array(
            matches.filter(~is_end), np.append(0, ends - np.arange(len(ends)))
        )
        fallback = pa.array(
            map(self._split_any, words.filter(~is_simple).to_pylist()), simple.type
        )
        simple_first = np.argsort(~is_simple, stable=True)
        return pa.concat_arrays([simple, fallback]).take(np.argsort(simple_first))

    def _split_any(self, word: str) -> list[bytes]:
        """Pre-tokenize one word using the tokenizer's own rules, with full Unicode support."""
        pieces = []
        for i, part in enumerate(re.split(self._special, word)):
            if i % 2:
                pieces.append(_SPECIAL_MARKER + part.encode())
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                pre_tokens = self._rules.pre_tokenizer.pre_tokenize_str(normalized)
                pieces += [
                    text.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                    for text, _ in pre_tokens
                ]
        return pieces

    def _walk(self, trie: dict) -> Iterator[tuple[bytes, list[int]]]:
        """Traverse the trie depth-first, yielding each piece and its token ids.

        ``last_tokens[i]`` is the last token for the first i + 1 symbols of the current path. Each
        new symbol starts as its own token and is merged leftwards until no merge applies.
        """
        lengths = self._length
        symbol_tokens = self._vocabulary.symbol_tokens
        merge_cache: dict[int, dict[int, int]] = defaultdict(dict)
        last_tokens: list[int] = []
        stack = [(0, symbol, node) for symbol, node in trie.items()]
        while stack:
            depth, edge, node = stack.pop()
            is_leaf = isinstance(node, bytes)
            del last_tokens[depth:]
            for end, symbol in enumerate(
                _to_symbols(node)[depth:] if is_leaf else (edge,), depth
            ):
                token = symbol_tokens[symbol]
                while end >= lengths[token]:
                    previous = last_tokens[end - lengths[token]]
                    if (merged := merge_cache[token].get(previous)) is None:
                        merged = merge_cache[token][previous] = self._merge_across(
                            previous, token
                        )
                    if merged == token:
                        break
                    token = merged
                last_tokens.append(token)
            if is_leaf:
                yield node, self._read_back(last_tokens)
            else:
                stack += [(depth + 1, symbol, child) for symbol, child in node.items()]

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= self._length[last_tokens[end]]
        return tokens[::-1]

    def _merge_across(self, previous: int, token: int) -> int:
        """Return the token that ``token`` first merges into after a prefix ending in ``previous``.

        The candidates are ``previous`` and, recursively, its right parts, each of which ended the
        prefix at some merge step. A merge applies only if it ranks before the merge that consumed
        the candidate. If none applies, ``token`` is returned unchanged.
        """
        result = token
        rank_limit = math.inf
        candidate = previous
        while candidate is not None:
            merged = self._vocabulary.merges.get((candidate, token))
            if merged is not None and self._rank[merged] < rank_limit:
                result = merged
            rank_limit = self._rank.get(candidate)
            candidate = self._right_part.get(candidate)
        return result


def _to_symbols(piece: bytes) -> list[int]:
    symbols = list(piece)
    symbols[-1] += _WORD_END_OFFSET
    return symbols


def _build_trie(pieces: Iterable[bytes]) -> dict:
    """Build a nested-dict trie keyed by symbol, storing pieces at their shortest unique prefix."""
    root: dict = {}
    for piece in pieces:
        node = root
        for depth, symbol in enumerate(_to_symbols(piece), start=1):
            child = node.setdefault(symbol, piece)
            if child is piece:
                break
            if isinstance(child, bytes):
                next_symbol = child[depth] + _WORD_END_OFFSET * (
                    depth == len(child) - 1
                )
                child = node[symbol] = {next_symbol: child}
            node = child
    return root


def _substitute(sequences: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``sequences`` with the elements of that entry in ``replacements``."""
    gathered = replacements.take(sequences.flatten())
    offsets = sequences.offsets.to_numpy()
    return to_list_array(
        gathered.flatten(), gathered.offsets.to_numpy()[offsets - offsets[0]]
    )
