"""Extracts that select, filter, sample, deduplicate, sort or union rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sampling import exact_sample
from starmart.operators.tables import union_with_label
from starmart.plans import entities
from starmart.sources.raw import RawSources


def statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the transaction columns shown on an account statement."""
    return RawSources.from_parquet(spark, source_dir).transactions.select(
        "account_id", F.col("txn_date").alias("value_date"), "transaction_id", "amount"
    )


def approved_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approved loan applications; undecided ones are excluded."""
    return RawSources.from_parquet(spark, source_dir).loans.where("approved")


def segment_records(
    spark: SparkSession,
    source_dir: str,
    segment: str = "premium",
    before: date = date(2025, 1, 1),
) -> DataFrame:
    """Return a segment's customer records that took effect before the given date."""
    customers = RawSources.from_parquet(spark, source_dir).customers
    return customers.where(
        (F.col("segment") == segment) & (F.col("record_date") < before)
    )


def distinct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions with exact duplicates removed."""
    return RawSources.from_parquet(spark, source_dir).transactions.distinct()


def accounts_as_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest record for each account, ignoring later updates."""
    return entities.accounts(RawSources.from_parquet(spark, source_dir))


def customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer record's city and province, filling missing cities with 'Unknown'."""
    customers = entities.fill_missing_city(
        RawSources.from_parquet(spark, source_dir).customers
    )
    return customers.select("customer_id", "record_date", "city", "province")


def day_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort transactions by date, then by amount descending."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return transactions.select(
        "txn_date", "amount", "transaction_id", "account_id"
    ).orderBy("txn_date", F.desc_nulls_last("amount"), "transaction_id")


def business_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union transactions and loan applications into a single event table."""
    raw = RawSources.from_parquet(spark, source_dir)
    events = {
        "transaction": raw.transactions.select("transaction_id", "txn_date", "amount"),
        "application": raw.loans.select("application_id", "app_date", "loan_amount"),
    }
    columns = ["event_id", "event_date", "amount"]
    return union_with_label(
        {kind: df.toDF(*columns) for kind, df in events.items()}, "kind"
    )


def sample_exact(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Return a deterministic, exact-size sample of the distinct transactions."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    df = transactions.select(
        "transaction_id", "account_id", "txn_date", "amount", "channel"
    )
    return exact_sample(df, ["transaction_id"], fraction, seed)
