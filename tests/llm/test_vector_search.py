"""Compare ball tree search with brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.ball_tree import MAX_SCORE, NO_SCORE, BallNode, TopKSearch
from starmart.llm.vector_search import quantize, top_inner_products
from tests.support import to_multiset


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).coalesce(2)
    return vectors_df.withColumns(
        {name: F.lit(name) for name in ("row", "shard", "score", "query")}
    )


def reference_score(query, vector):
    return max(min(sum(map(int.__mul__, query, vector)), MAX_SCORE), -MAX_SCORE)


def reference_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            (-reference_score(query, vector), candidate_id)
            for candidate_id, vector in rows
            if candidate_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def create_search(ids, points, k=5):
    return TopKSearch(
        ids, points, k, np.full(len(ids), NO_SCORE), np.zeros(len(ids), np.int64)
    )


@pytest.mark.parametrize("spread", [2, 200, 2**29])
def test_top_k_matches_reference_with_many_shards_blocks_and_ties(spark, spread):
    points = np.random.default_rng(0).integers(-spread, spread, (600, 6)).tolist()
    rows = [(i, points[0] if i % 3 == 0 else point) for i, point in enumerate(points)]
    input_dfs = create_vectors_df(spark, rows), create_vectors_df(spark, rows[::20])
    result_df = top_inner_products(*input_dfs, k=5, shard_rows=50, block_rows=12)
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows, rows[::20], 5))


def test_bound_prunes_most_of_clustered_shard_without_losing_results():
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, (16, 8)).repeat(250, 0) + rng.integers(
        -3, 4, (4000, 8)
    )
    ids = rng.permutation(4000)
    tree = BallNode.around(ids, points, leaf_size=16)
    search = create_search(ids[::100], points[::100])
    query_indices, result_ids, scores = search.run(tree)

    vector_rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in reference_top_k(vector_rows, vector_rows[::100], 5)
    ]
    assert list(zip(ids[::100][query_indices], result_ids, scores)) == expected
    assert search.compared < 0.25 * 40 * 4000

    bounded_search = TopKSearch(
        ids[::100], points[::100], 5, scores[4::5], result_ids[4::5]
    )
    assert (
        bounded_search.run(tree)[1].tolist()
        == result_ids.reshape(-1, 5)[:, :4].ravel().tolist()
    )
    assert bounded_search.compared < search.compared


def test_shard_of_identical_vectors_is_pruned_by_id():
    ids = np.arange(4096)
    points = np.ones((4096, 4), np.int64)
    search = create_search(ids[:1], points[:1])
    assert search.run(BallNode.around(ids, points, leaf_size=16))[1].tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert search.compared == 16


@pytest.mark.parametrize("k", [3, 59])
def test_vectors_of_any_magnitude_are_ranked_exactly(k):
    rng = np.random.default_rng(2)
    ids = np.arange(60)
    points = rng.integers(-MAX_SCORE, MAX_SCORE, (60, 2)) >> rng.integers(
        0, 63, (60, 1)
    )
    query_indices, result_ids, scores = create_search(ids, points, k).run(
        BallNode.around(ids, points, leaf_size=2)
    )
    vector_rows = list(enumerate(points.tolist()))
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in reference_top_k(vector_rows, vector_rows, k)
    ]
    assert list(zip(query_indices, result_ids, scores)) == expected


def test_handles_edge_case_rows(small_batches):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 7]),
        (4, [-1, 0, 7]),
        (-5, [0, 0]),
    ]
    valid_rows += [(8, [2**40, 1]), (9, [-(2**62), 2**62])]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    vectors_df = create_vectors_df(small_batches, valid_rows + invalid_rows)
    result_df = top_inner_products(vectors_df, vectors_df, k=9, shard_rows=2)
    assert to_multiset(result_df) == to_multiset(
        reference_top_k(valid_rows, valid_rows, 9)
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf")]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert embeddings_df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df).isEmpty()
        and top_inner_products(empty_df, non_empty_df).isEmpty()
    )
