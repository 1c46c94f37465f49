import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()
