"""Extracts that join tables or look up values from adjacent rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.history import build_scd2_versions
from starmart.operators.joins import skew_join, keep_unmatched, lookup
from starmart.operators.ordering import SortedRows, lead_scan, add_row_number
from starmart.plans import entities, facts
from starmart.plans.dimensions import branch_dimension, customer_dimension
from starmart.quality.quarantine import route_transactions
from starmart.schemas import ACCOUNT, POSTED_AT, VALIDITY
from starmart.sources.raw import RawSources


def transaction_branch_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each transaction's branch surrogate key, or null if the branch is unknown."""
    raw = RawSources.from_parquet(spark, source_dir)
    joined_df = lookup(
        raw.transactions, branch_dimension(raw), "branch_id", "branch_sk"
    )
    return joined_df.select("transaction_id", "branch_id", "branch_sk")


def applicant_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the current customer surrogate key for each loan application."""
    raw = RawSources.from_parquet(spark, source_dir)
    current_keys_df = facts.get_current_customer_keys(customer_dimension(raw))
    joined_df = lookup(raw.loans, current_keys_df, "customer_id", "customer_sk")
    return joined_df.select("application_id", "customer_id", "customer_sk")


def transaction_owner_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each transaction's account and customer surrogate keys by account ID."""
    raw = RawSources.from_parquet(spark, source_dir)
    account_keys_df = facts.get_account_keys(
        facts.build_dimensions(spark, raw, ["dim_account", "dim_customer"])
    )
    joined_df = skew_join(raw.transactions, account_keys_df, "account_id", "left")
    return joined_df.select("transaction_id", "account_sk", "customer_sk")


def ownerless_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned accounts, whose customer ID is null or unknown."""
    raw = RawSources.from_parquet(spark, source_dir)
    return keep_unmatched(entities.accounts(raw), raw.customers, "customer_id")


def booked_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions that reference a known account."""
    return entities.booked(RawSources.from_parquet(spark, source_dir))


def routed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each transaction as booked or quarantined."""
    routed_df = route_transactions(RawSources.from_parquet(spark, source_dir))
    return routed_df.select("transaction_id", "account_id", "booked")


def described_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich applications with branch, product and customer attributes, dropping unmatched rows."""
    raw = RawSources.from_parquet(spark, source_dir)
    loans = skew_join(raw.loans, raw.branches.distinct(), "branch_id")
    loans = skew_join(loans, raw.products.distinct(), "product_id")
    loans = skew_join(loans, entities.get_current_segments(raw), "customer_id")
    return loans.select(
        "application_id", "branch_name", "product_name", "segment", "loan_amount"
    )


def account_idle_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute days since each account ID's last transaction, as of the latest transaction date."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    latest_date = transactions.agg(F.max("txn_date")).scalar()
    last_txn_df = transactions.groupBy("account_id").agg(
        F.max("txn_date").alias("last_txn_date")
    )
    return last_txn_df.select(
        "account_id", F.datediff(latest_date, "last_txn_date").alias("idle_days")
    )


def customer_borrowing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each borrower's total approved loan amount and current segment."""
    raw = RawSources.from_parquet(spark, source_dir)
    loans_by_customer = raw.loans.where("approved").groupBy("customer_id")
    totals_df = loans_by_customer.agg(total("loan_amount").alias("approved_amount"))
    return totals_df.join(entities.get_current_segments(raw), "customer_id")


def next_application_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the customer's next application date to each application with a customer ID."""
    loans = RawSources.from_parquet(spark, source_dir).loans
    non_null_df = loans.select("customer_id", "app_date", "application_id").dropna()
    sorted_rows = SortedRows.of(
        non_null_df, ["app_date", "application_id"], key="customer_id"
    )
    return sorted_rows.scan(next_app_date=lead_scan(F.col("app_date"))).rows()


def numbered_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign distinct transactions consecutive surrogate keys from 1, in posting order."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    sort_cols = [POSTED_AT, "transaction_id"]
    return add_row_number(
        transactions.select(*sort_cols).distinct(), sort_cols, "transaction_sk"
    )


def account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 account history, with each version effective from its posting date."""
    accounts = RawSources.from_parquet(spark, source_dir).accounts.distinct()
    with_date_df = accounts.withColumn("posting_day", F.col(POSTED_AT).cast("date"))
    sorted_rows = SortedRows.of(with_date_df, [POSTED_AT], key="account_id")
    versions_df = build_scd2_versions(
        sorted_rows, "posting_day", number_as="version_sk"
    )
    return versions_df.select("version_sk", *ACCOUNT, *VALIDITY)
