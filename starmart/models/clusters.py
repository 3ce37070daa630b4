"""K-means clustering of customers by observed channel usage."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import entities
from starmart.schemas import CHANNELS
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.raw import RawSources

NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost run.
SEEDS = (1, 2, 3)
CELLS_PER_DEVIATION, GRID_REACH = 10, 25
# Maximum fraction of customers that may end up closer to another cluster's mean.
CONVERGENCE_THRESHOLD = 0.005
SHARE_COLUMNS = [f"{channel}_share" for channel in CHANNELS]


def channel_shares(raw: RawSources) -> DataFrame:
    """Compute the fraction of each customer's transactions in each documented channel."""
    counts = {channel: F.count_if(F.col("channel") == channel) for channel in CHANNELS}
    return (
        raw.transactions.groupBy("account_id")
        .agg(
            F.count("*").alias("txns"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .join(entities.accounts(raw), "account_id")
        .groupBy("customer_id")
        .agg(
            *(
                (F.sum(name) / F.sum("txns")).alias(share)
                for name, share in zip(counts, SHARE_COLUMNS)
            )
        )
        .join(entities.get_customer_ids(raw), "customer_id")
    )


def fit_centroids(
    points: DataFrame, feature_columns: Sequence[str], clusters: int
) -> list[list[float]]:
    """Fit k-means centroids on all points, running Lloyd's algorithm until assignments converge.

    Each iteration is a single aggregation that computes the new means and counts the points
    reassigned by the previous update.
    """
    prev_centroids, centroids = None, _init_centroids(points, feature_columns, clusters)
    while True:
        cluster = nearest_centroid(centroids, feature_columns)
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else cluster != nearest_centroid(prev_centroids, feature_columns)
        )
        aggregates = (
            F.count("*"),
            F.count_if(is_reassigned),
            F.array(*map(F.avg, feature_columns)),
        )
        stats = (
            points.groupBy(cluster)
            .agg(*aggregates)
            .toDF("no", "size", "moved", "mean")
            .collect()
        )
        if sum(row.moved for row in stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            return prev_centroids or centroids
        means = {row.no: row.mean for row in stats}
        prev_centroids, centroids = centroids, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]


def _init_centroids(
    points: DataFrame, feature_columns: Sequence[str], clusters: int
) -> list[list[float]]:
    """Pick initial centroids from the best of several k-means runs on a grid scaled to the data."""
    means, variance = points.agg(
        F.array(*map(F.avg, feature_columns)), sum(map(F.var_pop, feature_columns))
    ).first()
    if not variance:
        return [[mean or 0.0 for mean in means]]
    cell_width = math.sqrt(variance) / CELLS_PER_DEVIATION

    def get_cell_index(column: str, mean: float) -> Column:
        index = F.floor((F.col(column) - mean) / cell_width)
        return F.least(F.greatest(index, F.lit(-GRID_REACH)), F.lit(GRID_REACH))

    cells = (
        points.groupBy(*map(get_cell_index, feature_columns, means))
        .agg(
            F.array(*map(F.avg, feature_columns)).alias("mean"),
            F.count("*").alias("weight"),
        )
        .sortWithinPartitions("mean")
        .select(array_to_vector("mean").alias("features"), "weight")
    )
    cells = materialize(cells, "cells")
    runs = {
        str(seed): partial(
            KMeans(k=clusters, seed=seed, weightCol="weight", maxIter=50).fit, cells
        )
        for seed in SEEDS
    }
    models = run_concurrently(points.sparkSession, runs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def nearest_centroid(
    centroids: Sequence[Sequence[float]], feature_columns: Sequence[str]
) -> Column:
    """Return the 0-based index of the centroid nearest to each row."""
    distances = F.array(
        *(
            sum(
                (F.col(column) - coord) ** 2
                for column, coord in zip(feature_columns, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_customers(raw: RawSources, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return the channel shares and ``cluster_no`` of each customer with transactions."""
    shares = materialize(channel_shares(raw), "channel-shares")
    return shares.withColumn(
        "cluster_no",
        nearest_centroid(fit_centroids(shares, SHARE_COLUMNS, clusters), SHARE_COLUMNS),
    )


def customer_behaviour_clusters(
    spark: SparkSession, source_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster customers by channel mix, as a complement to the assigned segments."""
    return cluster_customers(RawSources.from_parquet(spark, source_dir), clusters)
