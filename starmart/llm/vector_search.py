"""Exact top-k inner product search, using one ball tree per shard.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard for one block. Nothing is broadcast. Shards are searched in batches that grow by
a factor of 8. After each batch, every query's kth score is passed to all shards of the next batch,
which use it as their initial pruning threshold and return only better matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.ball_tree import NO_SCORE, BallNode, TopKSearch
from starmart.llm.tasks import prepare, store

_SHARD_BATCH_GROWTH = 8
_MIN_SHARD_ROWS = 1000
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top k vectors per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are not read. Ties are
    broken by the smaller id, and a query never matches a vector with its own id. Duplicate vectors
    are ranked separately, and duplicate queries each get their own results. Shorter vectors are
    zero-padded. Rows with a null id, vector or component are ignored. Scores that overflow a long
    are clamped to +/-(2^63 - 1). The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare(vectors.sparkSession)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    vector_shards, num_shards = _partition_vectors(
        vectors, shard_rows, "shard", wanted=parallelism
    )
    query_blocks, num_blocks = _partition_vectors(queries, block_rows, "block")
    query_blocks = query_blocks.withColumnsRenamed(
        {"row": "query", "vec_id": "query_id"}
    )
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    top_k = vectors.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank int").limit(
        0
    )
    for first, last in _iter_shard_batches(num_shards):
        thresholds = top_k.where(F.col("rank") == k).select("query", "score", "vec_id")
        batch_queries = _replicate_rows(
            query_blocks.join(thresholds, "query", "left"), "shard", first, last
        )
        batch_vectors = _replicate_rows(
            vector_shards.where(F.col("shard").between(first, last)),
            "block",
            0,
            num_blocks - 1,
        )
        hits = (
            batch_vectors.groupBy("shard", "block")
            .cogroup(batch_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k), _HIT_SCHEMA
            )
        )
        ranked = hits.union(top_k.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_k = store(ranked.where(F.col("rank") <= k), "best")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, group_size: int, group_column: str, wanted: int = 1
) -> tuple[DataFrame, int]:
    """Assign each valid row an id and a hash group, and return the rows and the group count.

    Groups hold about ``group_size`` rows. They shrink if needed to reach ``wanted`` groups, as long
    as they stay large enough for a ball tree.
    """
    valid_rows = df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
    )
    stored = store(valid_rows, "vectors")
    num_rows = stored.count()
    num_groups = max(
        -(-num_rows // group_size), min(wanted, num_rows // _MIN_SHARD_ROWS)
    )
    return (
        stored.withColumn(
            group_column, F.pmod(F.hash("row"), F.lit(max(num_groups, 1)))
        ),
        num_groups,
    )


def _iter_shard_batches(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard index (inclusive) of each batch."""
    start, end = 0, 1
    while start < num_shards:
        yield start, min(end, num_shards) - 1
        start, end = end, end * _SHARD_BATCH_GROWTH


def _replicate_rows(
    df: DataFrame, index_column: str, first: int, last: int
) -> DataFrame:
    return df.withColumn(
        index_column, F.explode(F.sequence(F.lit(first), F.lit(max(first, last))))
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_indices = vec_ids = scores = np.empty(0, np.int64)
    if len(shard) and len(block):
        matrix = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        search = TopKSearch(
            block["query_id"].to_numpy(),
            matrix[len(shard) :],
            k,
            block["score"].fill_null(NO_SCORE).to_numpy(),
            block["vec_id"].fill_null(0).to_numpy(),
        )
        tree = BallNode.around(shard["vec_id"].to_numpy(), matrix[: len(shard)])
        query_indices, vec_ids, scores = search.run(tree)
    query_columns = {
        name: block[name].take(query_indices) for name in ("query", "query_id")
    }
    return pa.table({**query_columns, "vec_id": vec_ids, "score": scores})


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
