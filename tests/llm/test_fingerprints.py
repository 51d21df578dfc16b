import math
from collections import Counter

import regex
from pyspark.sql import functions as F

from shortfall.llm.fingerprints import (
    SUBSAMPLING_LEVELS,
    format_fingerprint,
    fit_lexicon,
    signature_similarity,
    signatures,
    with_signatures,
)
from tests.llm.corpora import (
    assert_native,
    documents,
    make_edge_case_documents,
    physical_plan,
    generate_text,
    table,
)

CORPUS = [(i, f"everywhere {generate_text(i, 150)} only{i}") for i in range(100)]
BAND = (math.log(5), math.log(50))


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def test_first_signature_hashes_sorted_terms_in_idf_band(spark):
    doc_freq = Counter(term for _, text in CORPUS for term in extract_terms(text))
    rows = [
        (text, [t for t in extract_terms(text) if 2 <= doc_freq[t] <= 20])
        for _, text in CORPUS
    ]
    lexicon = fit_lexicon(documents(spark, CORPUS), BAND)
    expected = F.xxhash64(
        F.sort_array(F.transform("terms", lambda term: F.xxhash64(term)))
    )
    is_match = signatures(F.col("text"), lexicon)[0] == expected
    assert (
        table(spark, rows, "text string, terms array<string>").where(is_match).count()
        == 100
    )


def test_similarity_decreases_with_edit_size(spark):
    lexicon = fit_lexicon(documents(spark, CORPUS), BAND)
    rows = []
    for (_, text), (_, other_text) in zip(CORPUS[:30], CORPUS[30:]):
        words = text.split()
        other_words = other_text.split()
        rows += [
            ("cosmetic", text, ", ".join([*reversed(words[1:]), "tyypo"]).upper()),
            ("small", text, " ".join(words[:-4] + other_words[-4:])),
            ("half", text, " ".join(words[:76] + other_words[76:])),
            ("unrelated", text, other_text),
        ]
    similarity = signature_similarity(
        signatures(F.col("text"), lexicon), signatures(F.col("edited"), lexicon)
    )
    pairs_df = table(spark, rows, "edit string, text string, edited string")
    means = dict(
        pairs_df.select("edit", similarity.alias("near"))
        .groupBy("edit")
        .avg("near")
        .collect()
    )
    assert means["cosmetic"] == 1
    assert 1 > means["small"] > 0.6 > means["half"] > 0.05 > 0.02 > means["unrelated"]


def test_edge_case_signatures_depend_only_on_text(odd_docs):
    signatures_df = with_signatures(odd_docs)
    assert signatures_df.columns == odd_docs.columns
    self_similarity = signature_similarity("signatures", "signatures")
    rows = signatures_df.select(
        "text", format_fingerprint("signatures"), self_similarity
    ).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert {similarity for _, _, similarity in rows} == {1}
    empty_fingerprint = ":" * (len(SUBSAMPLING_LEVELS) - 1)
    assert all(
        (fp == empty_fingerprint) == (not (text or "").strip()) for text, fp, _ in rows
    )
    non_empty = {(text, fp) for text, fp, _ in rows if fp != empty_fingerprint}
    assert (
        len(non_empty)
        == len({text for text, _ in non_empty})
        == len({fp for _, fp in non_empty})
    )


def test_empty_input_returns_no_rows(no_docs):
    assert with_signatures(no_docs).collect() == []


def test_signature_plan_is_native_and_has_no_shuffle(spark, small_dir):
    signatures_df = with_signatures(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert_native(signatures_df)
    assert "Exchange" not in physical_plan(signatures_df)
