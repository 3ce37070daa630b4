"""Tests that shuffle-based operators return the same results after shuffle output is lost."""

import pytest

from starmart.llm import packing, queries
from tests.outages import run_with_shuffle_loss, create_multi_wave_session
from tests.support import to_multiset

QUERIES = [
    queries.toxicity_scores,
    queries.nearest_vectors,
    queries.exact_duplicates,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.repeated_passages,
]


@pytest.fixture(scope="module")
def scattered_dir(spark, data_dir, tmp_path_factory) -> str:
    """Split the smallest corpus into several files so that only part of each scan is recomputed."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for table_name in ("documents", "labels", "embeddings"):
        df = queries.read_table(spark, str(data_dir / "sf0.001"), table_name)
        df.repartition(4).write.parquet(str(output_dir / f"{table_name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_after_shuffle_loss(
    spark, scattered_dir, monkeypatch, query
):
    monkeypatch.setattr(packing, "_LEAST_TASK_BYTES", 1)
    session = create_multi_wave_session(spark)
    rows = run_with_shuffle_loss(
        spark, lambda: to_multiset(query(session, scattered_dir))
    )
    # Only the layout produced by packed_pieces depends on the number of tasks.
    assert rows == to_multiset(
        query(session if query is queries.packed_pieces else spark, scattered_dir)
    )
