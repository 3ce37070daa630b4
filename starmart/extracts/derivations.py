"""Extracts that derive string, date and numeric columns using row-level expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates, text
from starmart.functions.measures import ratio
from starmart.plans.entities import CHURN_DAYS
from starmart.schemas import MONEY, POSTED_AT
from starmart.sources.raw import RawSources


def _select_derived_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Select a raw table's ID (its first column) followed by the derived columns."""
    return df.select(
        df.columns[0], *(expr.alias(name) for name, expr in columns.items())
    )


def stripped_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the name on each customer record."""
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).customers, name=text.strip("name")
    )


def title_cased_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert customer names to title case, treating each run of letters as a word."""
    customers = RawSources.from_parquet(spark, source_dir).customers
    return _select_derived_columns(customers, name=text.title_case("name"))


def names_in_one_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert customer names to uppercase for cards and lowercase for search."""
    customers = RawSources.from_parquet(spark, source_dir).customers
    return _select_derived_columns(
        customers, card_name=F.upper("name"), search_name=F.lower("name")
    )


def transaction_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a description for each transaction, such as '03/2025 payment online -12.50'."""
    period = F.format_string("%02d/%04d", F.month("txn_date"), F.year("txn_date"))
    description = F.concat_ws(
        " ", period, "transaction_type", "channel", F.col("amount").cast("string")
    )
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).transactions, description=description
    )


def transaction_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the date dimension key for each transaction."""
    transactions = RawSources.from_parquet(spark, source_dir).transactions
    return _select_derived_columns(transactions, date_id=dates.date_key("txn_date"))


def posting_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the posting date, day, month, quarter and year for each transaction."""
    posting_date = F.col(POSTED_AT).cast("date")
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).transactions,
        posting_day=posting_date,
        day=F.dayofmonth(posting_date),
        month=F.month(posting_date),
        quarter=F.quarter(posting_date),
        year=F.year(posting_date),
    )


def transaction_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the day of the week and a weekend flag for each transaction."""
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).transactions,
        day_of_week=dates.day_name("txn_date"),
        is_weekend=dates.is_weekend("txn_date"),
    )


def account_opening_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each account record's opening year and month as sortable, zero-padded strings."""
    accounts = RawSources.from_parquet(spark, source_dir).accounts
    return _select_derived_columns(
        accounts, yr=dates.format_year("open_date"), mo=dates.format_month("open_date")
    )


def posting_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each transaction's posting delay in days and the end date of its churn window."""
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).transactions,
        delay_days=F.datediff(F.col(POSTED_AT).cast("date"), "txn_date"),
        active_until=F.date_add("txn_date", CHURN_DAYS),
    )


def first_month_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the first month's interest for each loan application, rounded to the cent."""
    # Both factors have two decimal places, and the rate is an annual percentage.
    scaled_interest = F.col("loan_amount") * F.col("interest_rate") * 10_000
    interest = ratio(scaled_interest, F.lit(10_000 * 100 * 12)).cast(MONEY)
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).loans, interest=interest
    )


def application_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each loan application as undecided, refused, defaulted or performing."""
    approved = F.col("approved")
    outcome = (
        F.when(approved.isNull(), "undecided")
        .when(~approved, "refused")
        .when(F.col("defaulted"), "defaulted")
        .otherwise("performing")
    )
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).loans, outcome=outcome
    )


def money_moved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace zero transaction amounts with null, and flag amounts missing in the source."""
    amount = F.col("amount")
    return _select_derived_columns(
        RawSources.from_parquet(spark, source_dir).transactions,
        moved=F.nullif(amount, F.lit(0)),
        amount_missing=amount.isNull(),
    )
