"""Extracts that aggregate the raw rows, including duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import percent, ratio, total
from starmart.operators.tables import count_rows_by_table
from starmart.plans import entities
from starmart.schemas import MONEY, MONEY_TOTAL
from starmart.sources.raw import RawSources


def raw_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return count_rows_by_table(RawSources.from_parquet(spark, source_dir).tables())


def monthly_channel_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute transaction count and total amount by month, channel and type."""
    period_cols = F.year("txn_date").alias("year"), F.month("txn_date").alias("month")
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return transactions.groupBy(*period_cols, "channel", "transaction_type").agg(
        F.count("*").alias("txn_count"), total("amount").alias("total_amount")
    )


def average_amount_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average transaction amount per channel."""
    avg_amount = (
        ratio(F.sum("amount"), F.count("amount")).cast(MONEY).alias("avg_amount")
    )
    return (
        RawSources.from_parquet(spark, source_dir)
        .transactions.groupBy("channel")
        .agg(avg_amount)
    )


def last_transaction_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest transaction date for each account ID."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return transactions.groupBy("account_id").agg(
        F.max("txn_date").alias("last_txn_date")
    )


def business_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date range covered by transactions and loan applications."""
    return entities.get_business_date_range(RawSources.from_parquet(spark, source_dir))


def transacting_account_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact distinct count of account IDs in transactions."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return transactions.agg(F.count_distinct("account_id").alias("accounts"))


def customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct customer IDs."""
    return entities.get_customer_ids(RawSources.from_parquet(spark, source_dir))


def exceptions_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fraud-flagged transactions and null amounts per channel."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return transactions.groupBy("channel").agg(
        F.count_if("is_fraud_flag").alias("flagged_txns"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
    )


def approval_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of applications approved for each product ID."""
    rate = percent(F.count_if("approved"), F.count("*")).alias("approval_rate_pct")
    return (
        RawSources.from_parquet(spark, source_dir).loans.groupBy("product_id").agg(rate)
    )


def average_balance_by_account_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average net balance by account type, for accounts with transactions."""
    raw = RawSources.from_parquet(spark, source_dir)
    avg_balance = ratio(F.sum("balance"), F.count("balance")).cast(MONEY_TOTAL)
    return (
        raw.transactions.groupBy("account_id")
        .agg(F.sum("amount").alias("balance"))
        .join(entities.accounts(raw), "account_id")
        .groupBy("account_type")
        .agg(avg_balance.alias("avg_balance"))
    )


def channel_volume_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each channel's monthly transaction count and that of its previous active month."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    channel_window = Window.partitionBy("channel").orderBy("month_start")
    return (
        transactions.groupBy(
            "channel", F.trunc("txn_date", "month").alias("month_start")
        )
        .agg(F.count("*").alias("txn_count"))
        .withColumn("prev_txn_count", F.lag("txn_count").over(channel_window))
    )
