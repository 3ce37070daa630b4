"""Data quality audit log for a warehouse build. Failed checks are logged and don't stop the job."""

from collections.abc import Callable, Collection, Mapping
from decimal import Decimal
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import percent
from starmart.operators.tables import (
    count_rows,
    merge_aggregates,
    union_all,
    union_with_label,
)
from starmart.plans import entities, facts
from starmart.plans.dimensions import DIMENSION_BUILDERS
from starmart.quality import checks
from starmart.quality.checks import Check, evaluate_checks
from starmart.schemas import QUALITY_LOG
from starmart.scratch import output_path
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.raw import RawSources

ALL_CHECKS = range(1, 12)
DEFAULT_TOLERANCE = Decimal("0.01")

_FACT_CHECKS = {7, 8, 9, 11}
_SOURCE_TO_TARGET = {
    "raw_branches": "dim_branch",
    "raw_products": "dim_product",
    "raw_customers": "dim_customer",
    "raw_accounts": "dim_account",
    "raw_transactions": "fact_transactions",
    "raw_loan_applications": "fact_loan_applications",
}


def build_audit_log(
    raw: RawSources,
    get_table: Callable[[str], DataFrame],
    numbers: Collection[int] = ALL_CHECKS,
) -> DataFrame:
    """Return the results of the checks in ``numbers`` (all eleven by default), sorted by number.

    ``get_table`` returns a warehouse table or the quarantine table by name.
    """

    def check_customer_fk(
        number: int, entity: str, table_name: str, df: DataFrame
    ) -> DataFrame:
        return _customer_fk_check(
            number, entity, table_name, df, get_table("dim_customer")
        )

    check_groups = {
        (1, 2): lambda: _cleaning_checks(raw.customers),
        (3, 4): lambda: _history_checks(get_table("dim_customer")),
        (5,): lambda: check_customer_fk(
            5, "account", "dim_account", get_table("dim_account")
        ),
        (6,): lambda: _calendar_check(get_table("dim_date")),
        (7, 8, 9): lambda: _routing_checks(raw.transactions, get_table),
        (10,): lambda: check_customer_fk(
            10, "loan", "fact_loan_applications", raw.loans
        ),
        (11,): lambda: _loan_fact_check(get_table("fact_loan_applications")),
    }
    log_df = union_all(
        run()
        for group_numbers, run in check_groups.items()
        if set(group_numbers) & set(numbers)
    )
    selected_df = log_df.where(F.col("check_no").isin(*numbers))
    return selected_df.repartition(1).sortWithinPartitions("check_no")


def audit_sources(raw: RawSources, numbers: Collection[int] = ALL_CHECKS) -> DataFrame:
    """Return the audit log a build would write, using the same transformations as the build."""
    if set(numbers) & _FACT_CHECKS:
        tables = facts.build_tables(raw.transactions.sparkSession, raw)
        return build_audit_log(raw, tables.__getitem__, numbers)
    return build_audit_log(
        raw, cache(lambda name: DIMENSION_BUILDERS[name](raw)), numbers
    )


def _cleaning_checks(customers: DataFrame) -> DataFrame:
    duplicate_count = F.col("repeated_rows")
    missing_count = F.col("missing_values")
    dedup_detail = F.format_string(
        "Removed %d re-sent rows and kept %d", duplicate_count, "distinct_rows"
    )
    missing_detail = F.format_string(
        f"Kept %d rows without a city as {entities.UNKNOWN_CITY}", missing_count
    )
    return evaluate_checks(
        checks.measure_duplicates(customers, "city"),
        Check(1, "dedup_exact_rows", "customers", duplicate_count, dedup_detail),
        Check(2, "null_city_handling", "customers", missing_count, missing_detail),
    )


def _history_checks(dim_customer: DataFrame) -> DataFrame:
    version_count = F.col("versions")
    current_count = F.col("current_versions")
    key_count = F.col("keys")
    version_detail = F.format_string(
        "%d customers have %d versions", key_count, version_count
    )
    current_detail = F.format_string(
        "%d customers have %d current versions", key_count, current_count
    )
    table_name = "dim_customer"
    return evaluate_checks(
        checks.measure_versions(dim_customer, "customer_id"),
        Check(3, "scd2_build", table_name, version_count, version_detail),
        Check(
            4,
            "scd2_one_current_per_customer",
            table_name,
            current_count,
            current_detail,
            current_count == key_count,
        ),
    )


def _customer_fk_check(
    number: int, entity: str, table_name: str, df: DataFrame, customers: DataFrame
) -> DataFrame:
    orphan_count = F.col("orphan_rows")
    detail = F.format_string(
        f"%d of %d {entity}s have no known customer", orphan_count, "checked_rows"
    )
    return evaluate_checks(
        checks.measure_orphans(df, customers, "customer_id"),
        Check(
            number,
            f"fk_integrity_{entity}_customer",
            table_name,
            orphan_count,
            detail,
            orphan_count == 0,
        ),
    )


def _calendar_check(dim_date: DataFrame) -> DataFrame:
    day_count = F.col("days")
    bounds = [F.col(name).cast("string") for name in ("first_day", "last_day")]
    detail = F.when(
        day_count > 0,
        F.format_string("The calendar has %d days, %s to %s", day_count, *bounds),
    )
    return evaluate_checks(
        checks.measure_calendar(dim_date),
        Check(
            6,
            "dim_date_build",
            "dim_date",
            day_count,
            detail.otherwise("The calendar has 0 days"),
        ),
    )


def _routing_checks(
    transactions: DataFrame, get_table: Callable[[str], DataFrame]
) -> DataFrame:
    raw_count = F.col("raw_rows")
    clean_count = F.col("fact_rows")
    quarantined_count = F.col("quarantined_rows")
    quarantined_pct = percent(
        quarantined_count, F.greatest(raw_count, F.lit(1)), places=3
    ).cast("string")
    fk_detail = F.format_string(
        "Quarantined %d transactions (%s%%) for their account",
        quarantined_count,
        quarantined_pct,
    )
    count_detail = F.format_string(
        "%d clean and %d quarantined of %d raw rows",
        clean_count,
        quarantined_count,
        raw_count,
    )
    table_name = "fact_transactions"
    routed_count = clean_count + quarantined_count
    counts_df = merge_aggregates(
        count_rows(transactions, "raw_rows"),
        count_rows(get_table(table_name), "fact_rows"),
        count_rows(get_table("quarantine_transactions"), "quarantined_rows"),
    )
    return evaluate_checks(
        counts_df,
        Check(7, "fk_integrity_txn_account", table_name, quarantined_count, fk_detail),
        Check(
            8,
            "row_count_reconciliation",
            table_name,
            routed_count,
            count_detail,
            routed_count == raw_count,
        ),
        _row_count_check(9, "fact_transactions_build", table_name),
    )


def _loan_fact_check(fact_df: DataFrame) -> DataFrame:
    check = _row_count_check(11, "fact_loans_build", "fact_loan_applications")
    return evaluate_checks(count_rows(fact_df, "fact_rows"), check)


def _row_count_check(number: int, check_name: str, table_name: str) -> Check:
    row_count = F.col("fact_rows")
    return Check(
        number,
        check_name,
        table_name,
        row_count,
        F.format_string("The fact has %d rows", row_count),
    )


def reconcile(
    raw: RawSources,
    staged: Mapping[str, DataFrame],
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare each ``staged`` table's row count with that of the raw table of the same name.

    The allowed difference is ``tolerance`` times the raw row count, rounded down.
    """
    counts = {
        name: merge_aggregates(
            count_rows(raw.table(name), "raw_rows"), count_rows(df, "staged_rows")
        )
        for name, df in staged.items()
    }
    return (
        union_with_label(counts, "source_name")
        .withColumn("difference", F.col("raw_rows") - F.col("staged_rows"))
        .withColumn(
            "allowed", F.floor(F.col("raw_rows") * F.lit(tolerance)).cast("bigint")
        )
        .withColumn("passed", F.abs("difference") <= F.col("allowed"))
    )


def dq_audit_log(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run a build's eleven quality checks without storing the warehouse, and write the log."""
    path = output_path(spark, target_dir, "data_quality_log")
    write_csv(audit_sources(RawSources.from_parquet(spark, source_dir)), path)
    return read_csv(spark, path, QUALITY_LOG)


def dq_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many customer rows are exact duplicates."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [1])


def dq_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many distinct customer rows are missing a city."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [2])


def dq_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that there are as many current versions as customers."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [4])


def dq_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count accounts and loans without a known customer, and transactions without an account."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [5, 7, 10])


def dq_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the clean and quarantined transaction counts sum to the raw count."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [8])


def dq_build_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report row counts for the customer and date dimensions and both fact tables."""
    return audit_sources(RawSources.from_parquet(spark, source_dir), [3, 6, 9, 11])


def dq_reconcile_tolerance(
    spark: SparkSession, source_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Check that each cleaned table's row count is within ``tolerance`` of its raw row count."""
    raw = RawSources.from_parquet(spark, source_dir)
    tables = facts.build_tables(spark, raw)
    return reconcile(
        raw,
        {source: tables[target] for source, target in _SOURCE_TO_TARGET.items()},
        tolerance,
    )
