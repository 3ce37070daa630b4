"""Account-level views: monthly balances and bursts of fraud flags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import money_or_zero, zero_if_null, sum_or_zero
from starmart.operators.joins import skew_join
from starmart.plans import entities
from starmart.schemas import MONEY_TOTAL
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

BURST_WINDOW_DAYS = 7
BURST_MIN_FLAGS = 3


def compute_monthly_balances(raw: RawSources) -> DataFrame:
    """Compute monthly net flow and closing balance from each account's first to last active month."""
    monthly_flows = raw.transactions.groupBy(
        "account_id", month_index("txn_date").alias("month")
    ).agg(F.count("*").alias("txn_count"), sum_or_zero("amount").alias("net_amount"))
    account_window = Window.partitionBy("account_id").orderBy("month")
    fill_end_month = F.coalesce(F.lead("month").over(account_window) - 1, "month")
    is_active = F.col("covered") == F.col("month")
    return (
        monthly_flows.join(entities.get_account_ids(raw), "account_id")
        .withColumns(
            {
                "balance": F.sum("net_amount").over(account_window),
                "until": fill_end_month,
            }
        )
        .withColumn("covered", F.explode(F.sequence("month", "until")))
        .select(
            "account_id",
            month_start(F.col("covered")).alias("month_start"),
            zero_if_null(F.when(is_active, F.col("txn_count"))).alias("txn_count"),
            money_or_zero(F.when(is_active, F.col("net_amount"))).alias("net_amount"),
            F.col("balance").cast(MONEY_TOTAL).alias("closing_balance"),
        )
    )


def bursts(
    raw: RawSources,
    window_days: int = BURST_WINDOW_DAYS,
    min_flags: int = BURST_MIN_FLAGS,
) -> DataFrame:
    """Return each account's flagged days with at least ``min_flags`` flags in the trailing window.

    Bursts are detected from flagged rows only. Other transactions are deduplicated and counted
    only for days that fall within a burst window.
    """
    account_day_keys = ["account_id", "txn_date"]
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("txn_date"))
    trailing_window = account_window.rangeBetween(1 - window_days, 0)
    flagged_days = (
        entities.booked(raw, only=F.col("is_fraud_flag"))
        .select("transaction_id", *account_day_keys, "amount")
        .distinct()
        .groupBy(*account_day_keys)
        .agg(F.count("*").alias("flags"), F.sum(F.abs("amount")).alias("size"))
    )
    burst_totals = flagged_days.select(
        "account_id",
        F.col("txn_date").alias("last_day"),
        F.sum("flags").over(trailing_window).alias("flagged_txns"),
        money_or_zero(F.sum("size").over(trailing_window)).alias("flagged_amount"),
    ).where(F.col("flagged_txns") >= min_flags)
    window_dates = F.explode(
        F.sequence(F.date_sub("last_day", window_days - 1), "last_day")
    )
    burst_days = materialize(
        burst_totals.withColumn("txn_date", window_dates), "bursts"
    )

    transactions = raw.transactions.select("transaction_id", *account_day_keys)
    daily_counts = (
        skew_join(
            transactions,
            burst_days.select(*account_day_keys),
            account_day_keys,
            "left_semi",
        )
        .groupBy(*account_day_keys)
        .agg(F.count_distinct("transaction_id").alias("txns"))
    )
    return (
        burst_days.join(daily_counts, account_day_keys)
        .groupBy(*burst_totals.columns)
        .agg(F.sum("txns").alias("total_txns"))
        .withColumnRenamed("last_day", "txn_date")
    )


def account_month_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a monthly snapshot of each account's net flow and balance, including inactive months."""
    return compute_monthly_balances(RawSources.from_parquet(spark, source_dir))


def fraud_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts with three or more fraud flags within seven days."""
    return bursts(RawSources.from_parquet(spark, source_dir))
