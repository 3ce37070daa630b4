"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import from_cents, to_cents
from starmart.plans import entities
from starmart.schemas import MONEY
from starmart.scratch import scratch_path
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
DISTINCT_PRECISION = 14
# Keeps the quantile rank error well below 0.1 percent.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.002
# Pre-merge large sketches in this many buckets so that no single task receives all of them.
MERGE_BUCKETS = 256


def customer_summaries(raw: RawSources) -> DataFrame:
    """Return the transaction count and a HyperLogLog customer sketch per branch and month."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_PRECISION)
    return (
        entities.get_customer_transactions(entities.filter_known_branches(raw))
        .groupBy("branch_id", F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.count("*").alias("txn_count"), customer_sketch.alias("customers"))
    )


def active_customers(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and month; a null grouping key marks a total."""
    return summaries_df.cube("branch_id", "month_start").agg(
        F.sum("txn_count").alias("txn_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
    )


def estimate_amount_quantiles(raw: RawSources) -> DataFrame:
    """Estimate quantiles per segment and channel; each is an amount observed in that group.

    The KLL sketch stores integer cents because a double cannot represent every amount exactly.
    """
    sketch = F.kll_sketch_agg_bigint(to_cents("amount"), QUANTILE_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    estimates = [
        from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        entities.get_customer_transactions(raw, only=F.col("amount").isNotNull())
        .transform(_with_merge_bucket)
        .groupBy("segment", "channel", "team")
        .agg(F.count("*").alias("txn_count"), sketch.alias("sketch"))
        .groupBy("segment", "channel")
        .agg(F.sum("txn_count").alias("txn_count"), merged_sketch.alias("sketch"))
        .select("segment", "channel", "txn_count", *estimates)
    )


def find_heavy_hitters(
    transactions: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find accounts, known or not, with at least ``share`` of transactions with an account ID.

    Uses a single-pass frequent-items sketch to avoid shuffling the long tail of accounts. It never
    underestimates, and overestimates by at most a quarter of ``share``.
    """
    max_items_tracked = math.ceil(16 / share)
    estimates = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        _with_merge_bucket(transactions.select("account_id").dropna())
        .groupBy("team")
        .agg(
            F.expr(f"approx_top_k_accumulate(account_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("txns"),
        )
        # Group by a constant to handle empty input, which has no sketch to combine.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("txns").alias("total_txns"),
        )
        .select(F.inline(estimates).alias("account_id", "estimated_txns"), "total_txns")
        .where(F.col("estimated_txns") / F.col("total_txns") >= share)
    )


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("team", F.spark_partition_id() % MERGE_BUCKETS)


def approx_active_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per branch and month, then estimate all totals from the sketches."""
    summaries_df = customer_summaries(RawSources.from_parquet(spark, source_dir))
    target_dir = target_dir or scratch_path(spark, "customer-summaries")
    return active_customers(write_parquet(summaries_df, target_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts by segment and channel."""
    return estimate_amount_quantiles(RawSources.from_parquet(spark, source_dir))


def approx_heavy_accounts(
    spark: SparkSession, source_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter accounts by approximate transaction count."""
    return find_heavy_hitters(
        RawSources.from_parquet(spark, source_dir).transactions, share
    )
