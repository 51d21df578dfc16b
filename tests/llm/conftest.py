import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    Document,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[Document]:
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist()))


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_clashing_columns(documents(spark, make_edge_case_documents()))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
