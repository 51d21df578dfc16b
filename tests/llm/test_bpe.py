import hashlib
import random

import pytest
from tokenizers import Tokenizer

from shortfall.llm.bpe import Vocabulary, encode, with_decoded
from shortfall.llm.queries import BPE_FILE, bpe_round_trip
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    physical_plan,
    table,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.read(tokenizer_dir / BPE_FILE)


@pytest.fixture(scope="module")
def by_library(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BPE_FILE))

    def round_trip(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)

    return lambda rows: sort_rows(round_trip(*row) for row in rows)


def encode_and_decode(docs_df, vocabulary):
    return sort_rows(with_decoded(encode(docs_df, vocabulary), vocabulary).collect())


def test_sample_documents_match_reference_tokenizer(
    spark, small_dir, sample_rows, by_library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    result_df = bpe_round_trip(spark, small_dir)
    assert sort_rows(result_df.collect()) == [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        for doc_id, ids, decoded in by_library(sample_rows)
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_repeats_shared_prefixes_and_unicode_match_reference_tokenizer(
    spark, vocabulary, by_library
):
    rng = random.Random(1)
    subwords = [token.removesuffix("</w>") for token in vocabulary.spellings]
    chars = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x1F300, 0x1FB00)]
    ]
    special_fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        *"! a",
    ]
    texts = [
        " ".join(unit * n for n in range(1, 40))
        for unit in ("a", "!", "ha", ".", "😀", "lol")
    ]
    for alphabet in (subwords, chars, chars[:256], special_fragments, "aeo", "!?."):
        texts += [
            " ".join(
                "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(100)
            )
            for _ in range(40)
        ]
    rows = list(enumerate(texts))
    assert encode_and_decode(documents(spark, rows), vocabulary) == by_library(rows)


def test_edge_cases_match_reference_tokenizer(odd_docs, vocabulary, by_library):
    assert encode_and_decode(odd_docs, vocabulary) == by_library(
        make_edge_case_documents()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_produces_no_tokens(spark, vocabulary, by_library, rows):
    assert encode_and_decode(documents(spark, rows), vocabulary) == by_library(rows)


def test_decoding_skips_invalid_token_ids(spark, vocabulary):
    encoded_df = table(
        spark, [([0, None, -1, 10**6, 49407],), (None,)], "ids array<int>"
    )
    decoded = {row.decoded for row in with_decoded(encoded_df, vocabulary).collect()}
    assert decoded == {"! <|endoftext|>", ""}


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.read(tokenizer_dir / "byte_bpe_50k.json")
