"""The two fact tables, at a grain of one row per source row.

Facts reference the customer's current version, regardless of their own date. An unknown branch,
product or customer gives a null foreign key; only an unknown account excludes a transaction.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.joins import skew_join, lookup, sample_for_skew
from starmart.plans.dimensions import DIMENSION_BUILDERS
from starmart.schemas import DIMENSIONS, FACTS, TRANSACTION
from starmart.session import map_concurrently
from starmart.sources.raw import RawSources

Dimensions = Mapping[str, DataFrame]

LOAN_DIMENSIONS = ("dim_customer", "dim_branch", "dim_product")
TRANSACTION_DIMENSIONS = (*LOAN_DIMENSIONS, "dim_account")


def build_dimensions(
    spark: SparkSession, raw: RawSources, names: Iterable[str]
) -> Dimensions:
    """Build the named dimensions concurrently."""
    return map_concurrently(spark, lambda name: DIMENSION_BUILDERS[name](raw), names)


def get_current_customer_keys(dim_customer: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``customer_sk`` for each customer's current version.

    Surrogate keys increase with each version, so this needs neither validity dates nor a window.
    """
    return dim_customer.groupBy("customer_id").agg(
        F.max("customer_sk").alias("customer_sk")
    )


def get_account_keys(dimensions: Dimensions) -> DataFrame:
    """Return each ``account_id`` with its ``account_sk`` and its owner's ``customer_sk``.

    Joining accounts to customers first lets transactions resolve both keys in a single join.
    """
    customer_keys = get_current_customer_keys(dimensions["dim_customer"])
    accounts = dimensions["dim_account"].select(
        "account_id", "account_sk", "customer_id"
    )
    return lookup(accounts, customer_keys, "customer_id", "customer_sk").drop(
        "customer_id"
    )


def resolve_transaction_keys(
    transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Add dimension keys to all transactions. ``account_sk`` is null on those to quarantine.

    Accounts are joined first, so that their shuffle doesn't also carry the other surrogate keys.
    """
    sample = sample_for_skew(
        transactions.select("account_id", "branch_id", "product_id")
    )
    rows = skew_join(
        transactions, get_account_keys(dimensions), "account_id", "left", sample
    )
    return add_shared_dimension_keys(rows, dimensions, "txn_date", sample)


def transaction_fact(resolved: DataFrame) -> DataFrame:
    """Select the fact rows (those with a known account) from ``resolve_transaction_keys`` output."""
    return resolved.where(F.col("account_sk").isNotNull()).select(
        *FACTS["fact_transactions"]
    )


def get_quarantined_transactions(resolved: DataFrame) -> DataFrame:
    """Return ``resolve_transaction_keys`` rows with an unknown account, in their source schema."""
    return resolved.where(F.col("account_sk").isNull()).select(*TRANSACTION)


def loan_fact(loans: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a fact row with dimension keys for every loan application, approved or not."""
    rows = add_shared_dimension_keys(loans, dimensions, "app_date")
    customer_keys = get_current_customer_keys(dimensions["dim_customer"])
    resolved = lookup(rows, customer_keys, "customer_id", "customer_sk")
    return resolved.select(*FACTS["fact_loan_applications"])


def add_shared_dimension_keys(
    rows: DataFrame, dimensions: Dimensions, day: str, sample: DataFrame | None = None
) -> DataFrame:
    """Add the branch, product and date keys shared by both fact tables.

    ``sample`` is passed to ``skew_join``.
    """
    for entity in ("branch", "product"):
        dimension_keys = dimensions[f"dim_{entity}"].select(
            f"{entity}_id", f"{entity}_sk"
        )
        rows = skew_join(rows, dimension_keys, f"{entity}_id", "left", sample)
    return rows.withColumn("date_id", date_key(day))


def build_tables(spark: SparkSession, raw: RawSources) -> dict[str, DataFrame]:
    """Build the seven warehouse tables and the quarantine table. Fact joins are evaluated lazily."""
    dimensions = build_dimensions(spark, raw, DIMENSIONS)
    resolved = resolve_transaction_keys(raw.transactions, dimensions)
    return {
        **dimensions,
        "fact_transactions": transaction_fact(resolved),
        "fact_loan_applications": loan_fact(raw.loans, dimensions),
        "quarantine_transactions": get_quarantined_transactions(resolved),
    }


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the transaction fact table, resolving the customer through the account."""
    raw = RawSources.from_parquet(spark, source_dir)
    dimensions = build_dimensions(spark, raw, TRANSACTION_DIMENSIONS)
    return transaction_fact(resolve_transaction_keys(raw.transactions, dimensions))


def fact_loan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the loan application fact table."""
    raw = RawSources.from_parquet(spark, source_dir)
    return loan_fact(raw.loans, build_dimensions(spark, raw, LOAN_DIMENSIONS))
