"""The five dimensions. Surrogate keys are consecutive from 1 and independent of input row order."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendar import calendar
from starmart.operators.history import drop_unchanged_records, build_scd2_versions
from starmart.operators.ordering import add_row_number
from starmart.plans import entities
from starmart.schemas import (
    CUSTOMER,
    DIMENSIONS,
    POSTED_AT,
    VALIDITY,
    conform_to_schema,
)
from starmart.sources.raw import RawSources

TRACKED_ATTRIBUTES = ("segment", "city")


def customer_dimension(raw: RawSources) -> DataFrame:
    """Build one cleaned SCD2 version per distinct record, keyed in customer, then version order."""
    records = entities.sort_customer_records(raw.customers.drop("signup_date"))
    versions = build_scd2_versions(records, "record_date", number_as="customer_sk")
    return entities.standardise_customers(versions).select(*DIMENSIONS["dim_customer"])


def tracked_customer_history(raw: RawSources) -> DataFrame:
    """Build a cleaned SCD2 customer history, with a new version only when segment or city changes."""
    records = entities.sort_customer_records(
        entities.fill_missing_city(raw.customers.drop("signup_date"))
    )
    versions = build_scd2_versions(
        drop_unchanged_records(records, TRACKED_ATTRIBUTES), "record_date", "record_no"
    )
    schema = {"customer_id": "string", "version_no": "int", **CUSTOMER, **VALIDITY}
    return conform_to_schema(entities.standardise_customers(versions), schema)


def branch_dimension(raw: RawSources) -> DataFrame:
    """Deduplicate branches and assign surrogate keys, in file order if recorded, otherwise by id."""
    return _add_surrogate_key(raw.branches, "branch_sk")


def product_dimension(raw: RawSources) -> DataFrame:
    """Deduplicate products and assign surrogate keys in the same way as for branches."""
    return _add_surrogate_key(raw.products, "product_sk")


def _add_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    order_by = [POSTED_AT] if POSTED_AT in df.columns else df.columns
    return add_row_number(df.distinct(), order_by, key_col).drop(POSTED_AT)


def account_dimension(raw: RawSources) -> DataFrame:
    """Return each account's first row, keyed in arrival order. Foreign keys remain natural keys."""
    keyed_df = add_row_number(
        entities.accounts(raw), [POSTED_AT, "account_id"], "account_sk"
    )
    return keyed_df.drop(POSTED_AT)


def date_dimension(raw: RawSources) -> DataFrame:
    """Generate one row per day from the first to the last transaction or loan application."""
    return calendar(entities.get_business_date_range(raw))


DIMENSION_BUILDERS = {
    "dim_customer": customer_dimension,
    "dim_branch": branch_dimension,
    "dim_product": product_dimension,
    "dim_account": account_dimension,
    "dim_date": date_dimension,
}


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop only exact duplicate customer rows, then standardise names and fill missing cities."""
    return entities.standardise_customers(
        RawSources.from_parquet(spark, source_dir).customers.distinct()
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 customer dimension, with a version for every distinct record."""
    return customer_dimension(RawSources.from_parquet(spark, source_dir))


def scd2_tracked_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD2 customer history that skips records whose segment and city are unchanged."""
    return tracked_customer_history(RawSources.from_parquet(spark, source_dir))


def dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the branch dimension."""
    return branch_dimension(RawSources.from_parquet(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension."""
    return product_dimension(RawSources.from_parquet(spark, source_dir))


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the account dimension, which bridges transactions to customers."""
    return account_dimension(RawSources.from_parquet(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, without gaps."""
    return date_dimension(RawSources.from_parquet(spark, source_dir))
