"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from starmart.llm.vocabularies import BYTE_BPE, PIECE_BPE, vocabulary_path
from tests.llm.corpora import make_edge_case_rows, create_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def small_batches(cluster_like):
    """Return a session with small Arrow batches and automatic broadcast joins disabled."""
    session = cluster_like.newSession()
    for key, value in cluster_like.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def awkward(small_batches):
    return create_documents_df(small_batches, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return vocabulary_path(BYTE_BPE)


@pytest.fixture(scope="session")
def piece_bpe() -> str:
    return vocabulary_path(PIECE_BPE)
