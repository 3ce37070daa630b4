"""KPI lineage: which raw rows each KPI includes, and why the others are excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, month_from_key, year_from_key
from starmart.functions.measures import money_or_zero
from starmart.operators.tables import union_all
from starmart.plans import facts
from starmart.sources.raw import RawSources

COUNTED, UNEXPLAINED = "counted", "unexplained"

# Exclusion reasons for each KPI, in order of precedence.
_NO_CUSTOMER_REASONS = ("unknown_account", "unknown_customer")
TRANSACTION_REASONS = {
    "kpi_fraud_rate": ("unknown_account",),
    "kpi_monthly_revenue": ("unknown_account", "unknown_branch", "unknown_product"),
    "kpi_churn_rate": _NO_CUSTOMER_REASONS,
    "kpi_avg_txn_by_segment": _NO_CUSTOMER_REASONS,
    "kpi_lifetime_value": _NO_CUSTOMER_REASONS,
}
LOAN_REASONS = {
    "kpi_loan_default_rate": ("not_approved", "unknown_branch", "unknown_product")
}


def trace_kpi_lineage(raw: RawSources, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate fact and quarantine row counts and amounts by KPI, month and ``outcome``.

    Any difference from the raw totals, positive or negative, is reported as 'unexplained'.
    """
    unknown_key_flags = {
        f"unknown_{entity}": F.col(f"{entity}_sk").isNull()
        for entity in ("branch", "product", "customer")
    }
    fact_date_id = F.col("date_id")
    txn_date_id = date_key("txn_date")
    app_date_id = date_key("app_date")
    not_approved = ~F.col("approved").eqNullSafe(True)
    transaction_totals = [
        _monthly(raw.transactions, txn_date_id, "amount", is_raw=F.lit(True)),
        _monthly(
            tables["quarantine_transactions"],
            txn_date_id,
            "amount",
            unknown_account=F.lit(True),
        ),
        _monthly(
            tables["fact_transactions"], fact_date_id, "amount", **unknown_key_flags
        ),
    ]
    applications = tables["fact_loan_applications"]
    loan_totals = [
        _monthly(raw.loans, app_date_id, "loan_amount", is_raw=F.lit(True)),
        _monthly(
            applications,
            fact_date_id,
            "loan_amount",
            not_approved=not_approved,
            **unknown_key_flags,
        ),
    ]
    return _attribute_outcomes(transaction_totals, TRANSACTION_REASONS).union(
        _attribute_outcomes(loan_totals, LOAN_REASONS)
    )


def _monthly(
    rows: DataFrame, date_id: Column, amount: str, **flags: Column
) -> DataFrame:
    group_keys = {
        "year": year_from_key("date_id"),
        "month": month_from_key("date_id"),
        **flags,
    }
    grouped = (
        rows.withColumn("date_id", date_id).withColumns(group_keys).groupBy(*group_keys)
    )
    return grouped.agg(F.count("*").alias("rows"), F.sum(amount).alias("amount"))


def _attribute_outcomes(
    monthly_totals: Sequence[DataFrame], reasons_by_kpi: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Attribute monthly totals to each KPI's outcomes.

    Raw totals are added to 'unexplained'. Fact and quarantine totals are subtracted from it and
    added to their first matching exclusion reason, or to 'counted' if none applies.
    """

    def build_entry(kpi: str, outcome: Column, sign: Column) -> Column:
        return F.struct(
            F.lit(kpi).alias("kpi"), outcome.alias("outcome"), sign.alias("sign")
        )

    is_output = F.col("is_raw").isNull()
    entries = []
    for kpi, reasons in reasons_by_kpi.items():
        matched_outcome = F.coalesce(
            *(F.when(F.col(reason), reason) for reason in reasons), F.lit(COUNTED)
        )
        entries.append(build_entry(kpi, matched_outcome, F.when(is_output, 1)))
        entries.append(
            build_entry(kpi, F.lit(UNEXPLAINED), F.when(is_output, -1).otherwise(1))
        )
    sign = F.col("sign")
    return (
        union_all(monthly_totals, fill_columns=True)
        .select("*", F.inline(F.array(*entries)))
        .groupBy("kpi", "year", "month", "outcome")
        .agg(
            F.sum(sign * F.col("rows")).alias("row_count"),
            money_or_zero(F.sum(sign * F.col("amount"))).alias("total_amount"),
        )
        .where((F.col("row_count") != 0) | (F.col("total_amount") != 0))
    )


def kpi_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each KPI against the raw transactions and loan applications by month."""
    raw = RawSources.from_parquet(spark, source_dir)
    return trace_kpi_lineage(raw, facts.build_tables(spark, raw))
