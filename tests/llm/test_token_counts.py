from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from shortfall.llm.queries import WORD_PIECE_FILE, word_piece_counts
from shortfall.llm.token_counts import PieceCounter, count_tokens, token_totals
from tests.llm.corpora import (
    SYLLABLES,
    sort_rows,
    make_edge_case_documents,
    physical_plan,
    split_words,
    table,
)

PIECE = st.text("abc", min_size=1, max_size=5)


def count_greedy_tokens(word, pieces):
    """Count tokens by greedy longest match, or return 0 if the word cannot be fully tokenized."""
    word, start, count = " " + word, 0, 0
    while start < len(word):
        ends = range(min(len(word), start + 20), start, -1)
        start = next((end for end in ends if word[start:end] in pieces), None)
        if start is None:
            return 0
        count += 1
    return count


def brute_force(rows, pieces):
    doc_counts = [
        (i, [count_greedy_tokens(word, pieces) for word in split_words(text)])
        for i, text in rows
    ]
    return sort_rows(
        (i, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for i, counts in doc_counts
    )


@settings(max_examples=500)
@given(
    st.sets(PIECE), st.sets(PIECE), st.lists(st.text("abc", min_size=1, max_size=12))
)
def test_piece_counter_matches_word_piece_library(
    initial_pieces, continuation_pieces, words
):
    pieces = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    reference_model = WordPiece(
        {piece: i for i, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    counter = PieceCounter.from_word_pieces(pieces)
    for word in words:
        assert counter.count(word) == sum(
            token.id > 0 for token in reference_model.tokenize(word)
        )


def test_sample_document_counts_match_brute_force(
    spark, small_dir, sample_rows, tokenizer_dir
):
    model = SentencePieceProcessor(model_file=str(tokenizer_dir / WORD_PIECE_FILE))
    pieces = {
        model.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(model))
    }
    counts_df = word_piece_counts(spark, small_dir)
    assert sort_rows(counts_df.drop("lang", "source").collect()) == brute_force(
        sample_rows, pieces
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_edge_case_counts_match_brute_force(odd_docs):
    pieces = {
        " ",
        "x",
        "xxx",
        " again",
        *SYLLABLES[1:],
        *(f" {syllable}" for syllable in SYLLABLES[:5]),
    }
    counts_df = count_tokens(odd_docs, PieceCounter(pieces))
    assert sort_rows(counts_df.collect()) == brute_force(
        make_edge_case_documents(), pieces
    )


def test_token_totals_include_null_group(spark):
    rows = [("a", "ab ab"), ("a", "?"), (None, "abb"), (None, None)]
    docs_df = table(spark, rows, "source string, text string")
    totals_df = token_totals(docs_df, PieceCounter([" ab", "b"]), ["source"])
    assert sort_rows(totals_df.collect()) == [("a", 2, 3, 3, 1), (None, 2, 1, 2, 0)]


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, PieceCounter([])).collect() == []
