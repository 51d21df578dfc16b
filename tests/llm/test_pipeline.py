from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, run
from shortfall.storage import write_out
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # The low-quality texts and the email address are synthetic test data.
    texts = [generate_text(i, 120) for i in range(40)]
    texts += [generate_text(i, 120).replace(" ", "$$$ ") for i in range(40, 46)]
    texts += [
        "too short",
        texts[3],
        "A" + texts[4][1:],
        f"{generate_text(49, 120)} jo@mail.example",
    ]
    texts[4] = "a" + texts[4][1:]
    rows = [(i, text, "xx", "ba"[i % 2], len(text)) for i, text in enumerate(texts)]
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, 1) for i in [*range(10), *range(30, 40)]] + [(40, 0), (21, None)]
    table(spark, labels, "doc_id long, quality long").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in PIPELINE_STAGES:
        assert (
            docs_df.schema.simpleString()
            == table(spark, [], SCHEMA).schema.simpleString()
        )
        docs_df = write_out(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert sorted(row.doc_id for row in filtered) == [*range(40), 47, 48, 49]
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 49]
    (changed,) = set(redacted) - set(deduplicated)
    assert (changed.text, changed.n_chars) == (
        f"{generate_text(49, 120)} [EMAIL]",
        len(changed.text),
    )
    assert set(mixed) < set(redacted)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"a": 41 * 5 / 7, "b": 41 * 2 / 7}, abs=1)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) >= 120 for row in encoded)
    assert sorted(run(spark, corpus_dir).collect()) == sorted(encoded)


@pytest.mark.parametrize(
    ("name", "least", "most"),
    [
        ("quality_rules", 6, 6),
        ("simhash_near_dedup", 12, 12),
        ("pii", 16, 16),
        ("source_mixing", 8, 48),
        ("bpe_encoding", 16, 16),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name, least, most):
    stage = dict(PIPELINE_STAGES)[name]
    rows = [
        (*row, None, [None, "a"][i % 2], None)
        for i, row in enumerate(make_edge_case_documents())
    ]
    result_df = stage(
        spark, with_clashing_columns(table(spark, rows, SCHEMA)), corpus_dir
    )
    assert least <= len(result_df.collect()) <= most
    assert result_df.columns == DOCUMENT_COLUMNS or name == PIPELINE_STAGES[-1][0]
    assert stage(spark, table(spark, [], SCHEMA), corpus_dir).collect() == []
