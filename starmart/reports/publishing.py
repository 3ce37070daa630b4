"""Publish KPIs from a stored warehouse and verify copies of that warehouse."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import start_of
from starmart.incremental.loads import QUARTER_STARTS, LoadWindow
from starmart.operators.joins import keep_unmatched
from starmart.operators.tables import diff_tables, union_with_label
from starmart.plans.star import AMOUNT_COLUMNS, Star, SummarisedStarSchema
from starmart.plans.warehouse import Warehouse
from starmart.reports.dashboard import METRIC_TYPE
from starmart.reports.kpis import KPIS
from starmart.schemas import POSTED_AT, WAREHOUSE_TABLES
from starmart.scratch import materialize, stable_scratch_path, scratch_path
from starmart.session import map_concurrently
from starmart.sources import files
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources

# The column summed for each KPI's control total, which consumers use to check completeness.
CONTROL_COLUMNS = {
    "kpi_monthly_revenue": "total_amount",
    "kpi_churn_rate": "churn_rate_pct",
    "kpi_loan_default_rate": "default_rate_pct",
    "kpi_fraud_rate": "fraud_rate_pct",
    "kpi_avg_txn_by_segment": "avg_txn_value",
    "kpi_account_growth": "mom_growth_pct",
    "kpi_lifetime_value": "avg_customer_lifetime_value",
}
YEAR_END_CLOSE = date(2026, 1, 1)


def publish_kpis(spark: SparkSession, star: Star, target_dir: str) -> DataFrame:
    """Overwrite each KPI's output in sort order, and return its row count and control total."""

    def publish(name: str) -> DataFrame:
        written_df = write_parquet(KPIS[name](star), files.join(target_dir, name))
        return written_df.selectExpr(*_control_total_exprs(name))

    return union_with_label(map_concurrently(spark, publish, KPIS), "kpi")


def describe_objects(
    warehouse: Warehouse, names: Iterable[str], label_col: str
) -> DataFrame:
    """Query the ``row_count`` and ``control_total`` of the named tables and KPIs through SQL."""
    queries = (
        f"SELECT '{name}' AS {label_col}, {', '.join(_control_total_exprs(name))} FROM {name}"
        for name in names
    )
    return warehouse.sql(" UNION ALL ".join(queries))


def _control_total_exprs(name: str) -> tuple[str, str]:
    column = (CONTROL_COLUMNS | AMOUNT_COLUMNS).get(name, "NULL")
    return (
        "count(*) AS row_count",
        f"CAST(sum({column}) AS {METRIC_TYPE}) AS control_total",
    )


def compare_kpis(
    spark: SparkSession, source: Star, copies: Mapping[str, Star]
) -> DataFrame:
    """Report, for each copy and KPI, whether the result rows match the source."""
    source = SummarisedStarSchema(**source.tables())
    copies = {
        name: SummarisedStarSchema(**copy.tables()) for name, copy in copies.items()
    }

    def compare(name: str) -> DataFrame:
        kpi = KPIS[name]
        results = {copy_name: kpi(copy) for copy_name, copy in copies.items()}
        return materialize(diff_tables(kpi(source), results), name)

    diffs = map_concurrently(spark, compare, KPIS)
    report = union_with_label(diffs, "kpi")
    return report.select("copy_name", *report.drop("copy_name").columns)


def filter_posted_before(star: Star, raw: RawSources, cutoff: date) -> Star:
    """Return the star schema without fact rows that the source posted on or after ``cutoff``."""

    def apply_cutoff(fact: DataFrame, source: DataFrame, key: str) -> DataFrame:
        excluded_keys = source.where(F.col(POSTED_AT) >= start_of(cutoff)).select(key)
        return keep_unmatched(fact, materialize(excluded_keys, "later-ids"), key)

    transactions = apply_cutoff(
        star.fact_transactions, raw.transactions, "transaction_id"
    )
    loans = apply_cutoff(star.fact_loan_applications, raw.loans, "application_id")
    return replace(star, fact_transactions=transactions, fact_loan_applications=loans)


def publish_kpi_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    database: str = "bank",
) -> DataFrame:
    """Store the warehouse tables and the seven KPIs, and register them in one SQL database."""
    warehouse = Warehouse(
        spark, target_dir or stable_scratch_path(spark, database), database
    )
    warehouse.load(
        Star.build(spark, RawSources.from_parquet(spark, source_dir)).tables(), KPIS
    )
    return materialize(describe_objects(warehouse, KPIS, "kpi"), "report")


def kpi_sql_catalog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    database: str = "bank_kpis",
    cutoff: date = QUARTER_STARTS[-1],
) -> DataFrame:
    """Load a database as of ``cutoff``, then in full, and report its totals after each load."""
    raw = RawSources.from_parquet(spark, source_dir)
    warehouse = Warehouse(
        spark, target_dir or stable_scratch_path(spark, database), database
    )
    totals_by_load = {}
    for load in (LoadWindow(1, None, cutoff), LoadWindow(2, None, None)):
        warehouse.load(Star.build(spark, load.sources(raw)).tables(), KPIS)
        totals = describe_objects(warehouse, [*WAREHOUSE_TABLES, *KPIS], "object_name")
        totals_by_load[load.number] = materialize(totals, "objects")
    return union_with_label(totals_by_load, "load_no")


def verify_warehouse_copy(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    stale_since: date = YEAR_END_CLOSE,
) -> DataFrame:
    """Export the warehouse to a data lake folder and check that the copy yields the same KPIs.

    The 'full' copy is the export itself. The 'stale' copy excludes facts posted on or after
    ``stale_since``, showing which KPIs would be wrong if read from that older snapshot.
    """
    raw = RawSources.from_parquet(spark, source_dir)
    source = Star.build(spark, raw).store(scratch_path(spark, "warehouse"))
    export = source.export(target_dir or scratch_path(spark, "lake"))
    copies = {"full": export, "stale": filter_posted_before(export, raw, stale_since)}
    return compare_kpis(spark, source, copies)
