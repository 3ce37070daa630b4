"""Business rules shared by all jobs.

* Accounts are deduplicated to their earliest-posted row.
* A customer's records are ordered by ``record_date``, then ``posted_at``; the latest is current.
* A transaction is booked if its account is known. Its customer is that account's owner, if known.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import fill_missing, strip, title_case
from starmart.operators.calendar import get_date_range
from starmart.operators.dedup import first_per_key, last_per_key
from starmart.operators.joins import (
    skew_join,
    drop_orphans,
    keep_matched,
    sample_for_skew,
)
from starmart.operators.ordering import SortedRows
from starmart.schemas import POSTED_AT
from starmart.sources.raw import RawSources

RECORD_ORDER = ("record_date", POSTED_AT)
UNKNOWN_CITY = "Unknown"
# A customer has churned after more than this many days without a transaction.
CHURN_DAYS = 90


def standardise_customers(records: DataFrame) -> DataFrame:
    """Strip and title-case the name, and fill a missing city."""
    return fill_missing_city(records).withColumn("name", title_case(strip("name")))


def fill_missing_city(records: DataFrame) -> DataFrame:
    """Replace missing cities with 'Unknown'."""
    return records.withColumn("city", fill_missing("city", UNKNOWN_CITY))


def sort_customer_records(records: DataFrame) -> SortedRows:
    """Deduplicate and sort customer records for window scans over each customer's history."""
    return SortedRows.of(records.distinct(), RECORD_ORDER, key="customer_id")


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    return last_per_key(records, ["customer_id"], RECORD_ORDER)


def get_current_segments(raw: RawSources) -> DataFrame:
    """Return ``customer_id`` and ``segment`` from each customer's current record."""
    return get_current_records(raw.customers).select("customer_id", "segment")


def accounts(raw: RawSources) -> DataFrame:
    """Return the earliest-posted row for each account."""
    return first_per_key(raw.accounts, ["account_id"], [POSTED_AT])


def get_account_ids(raw: RawSources) -> DataFrame:
    """Return the distinct account ids."""
    return raw.accounts.select("account_id").distinct()


def get_customer_ids(raw: RawSources) -> DataFrame:
    """Return the distinct customer ids."""
    return raw.customers.select("customer_id").distinct()


def get_account_owners(raw: RawSources) -> DataFrame:
    """Return each ``account_id`` with its owner's ``customer_id``, null if the owner is unknown."""
    known_customers = get_customer_ids(raw).withColumn("known_id", F.col("customer_id"))
    owners = _join_account_owners(raw, known_customers, "left")
    return owners.select("account_id", F.col("known_id").alias("customer_id"))


def get_customer_accounts(raw: RawSources) -> DataFrame:
    """Return ``account_id``, ``customer_id`` and current ``segment`` where the owner is known."""
    return _join_account_owners(raw, get_current_segments(raw), "inner")


def _join_account_owners(raw: RawSources, customers: DataFrame, how: str) -> DataFrame:
    accounts_df = accounts(raw).select("account_id", "customer_id")
    sample = sample_for_skew(raw.accounts.select("customer_id"))
    return skew_join(accounts_df, customers, "customer_id", how, sample)


def booked(raw: RawSources, only: Column | None = None) -> DataFrame:
    """Return transactions of known accounts, keeping duplicates. ``only`` is an optional filter."""
    transactions = raw.transactions if only is None else raw.transactions.where(only)
    return drop_orphans(transactions, raw.accounts, "account_id")


def get_customer_transactions(raw: RawSources, only: Column | None = None) -> DataFrame:
    """Return booked transactions with a known customer, adding ``customer_id`` and ``segment``."""
    transactions = raw.transactions if only is None else raw.transactions.where(only)
    return skew_join(transactions, get_customer_accounts(raw), "account_id")


def filter_known_branches(raw: RawSources) -> RawSources:
    """Return the sources without transactions whose own ``branch_id`` is null or unknown."""
    return raw.replacing(
        raw_transactions=keep_matched(raw.transactions, raw.branches, "branch_id")
    )


def get_latest_booked_date(raw: RawSources) -> date | None:
    """Return the latest booked transaction date, the reference date for measuring inactivity.

    This is nearly always the last day of the extract, so that day's rows are checked first to
    avoid joining the whole table.
    """
    max_txn_date = raw.transactions.agg(F.max("txn_date")).first()[0]
    if max_txn_date is None or booked(raw, F.col("txn_date") == max_txn_date).count():
        return max_txn_date
    return booked(raw).agg(F.max("txn_date")).first()[0]


def get_business_date_range(raw: RawSources) -> DataFrame:
    """Return the date range of all transactions (including quarantined) and loan applications."""
    return get_date_range(
        raw.transactions.select("txn_date"), raw.loans.select("app_date")
    )
