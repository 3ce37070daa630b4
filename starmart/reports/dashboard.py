"""Metrics for the executive dashboard: four KPI cards and three charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null, percent, total
from starmart.operators.tables import merge_aggregates, union_with_label
from starmart.plans.star import AnyStarSchema, VirtualStarSchema, filter_by_year
from starmart.reports.kpis import with_year_and_month
from starmart.scratch import materialize
from starmart.session import run_concurrently

DEFAULT_YEAR = 2025
# Enough precision and scale for monetary totals, counts and rates.
METRIC_TYPE = "decimal(29,3)"


def aggregate_transactions(star: AnyStarSchema, *by: str) -> DataFrame:
    """Aggregate transactions into ``txns``, ``flagged`` and ``amount`` at the ``by`` grain."""
    return (
        with_year_and_month(star.fact_transactions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_fraud_flag").alias("flagged"),
            F.sum("amount").alias("amount"),
        )
    )


def aggregate_loans(star: AnyStarSchema, *by: str) -> DataFrame:
    """Count approved ``loans`` and their ``defaults`` at the ``by`` grain."""
    return (
        star.fact_loan_applications.where("approved")
        .groupBy(*by)
        .agg(F.count("*").alias("loans"), F.count_if("defaulted").alias("defaults"))
    )


def build_kpi_cards(transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the four KPI card metrics as a single row."""
    return merge_aggregates(
        transactions.agg(
            total("amount").alias("total_revenue"),
            zero_if_null(F.sum("txns")).alias("total_transactions"),
            percent(F.sum("flagged"), F.sum("txns"), places=3).alias("fraud_rate_pct"),
        ),
        loans.agg(percent(F.sum("defaults"), F.sum("loans")).alias("default_rate_pct")),
    )


def build_revenue_chart(transactions: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Return net revenue per branch name."""
    joined = transactions.join(dim_branch, "branch_sk")
    return joined.groupBy("branch_name").agg(total("amount").alias("total_amount"))


def build_fraud_chart(transactions: DataFrame) -> DataFrame:
    """Return the number of flagged transactions per month."""
    return transactions.groupBy("year", "month").agg(
        F.sum("flagged").alias("flagged_txns")
    )


def build_defaults_chart(loans: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the number of defaulted loans per product name."""
    joined = loans.join(dim_product, "product_sk")
    return joined.groupBy("product_name").agg(F.sum("defaults").alias("defaults"))


def build_dashboard_page(
    spark: SparkSession, star: AnyStarSchema, year: int
) -> DataFrame:
    """Compute one year's metrics by ``visual`` and ``label``, scanning each fact table once."""
    year_star = filter_by_year(star, year)
    aggregates = {
        "transactions": aggregate_transactions(year_star, "branch_sk", "year", "month"),
        "loans": aggregate_loans(year_star, "product_sk"),
    }
    steps = {name: partial(materialize, df, name) for name, df in aggregates.items()}
    transactions, loans = run_concurrently(spark, steps).values()

    cards = build_kpi_cards(transactions, loans)
    cards = cards.select(*(F.col(name).cast(METRIC_TYPE) for name in cards.columns))
    month = F.format_string("%02d", "month")
    visuals = {
        "card": cards.unpivot([], cards.columns, "label", "figure"),
        "revenue_by_branch": build_revenue_chart(transactions, star.dim_branch),
        "fraud_by_month": build_fraud_chart(transactions).select(month, "flagged_txns"),
        "defaults_by_product": build_defaults_chart(loans, star.dim_product),
    }
    metrics = {
        name: visual.toDF("label", "figure").withColumn(
            "figure", F.col("figure").cast(METRIC_TYPE)
        )
        for name, visual in visuals.items()
    }
    return union_with_label(metrics, "visual")


def summary_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue, total transactions, fraud rate and default rate across all years."""
    star = VirtualStarSchema.from_parquet(spark, source_dir)
    return build_kpi_cards(aggregate_transactions(star), aggregate_loans(star))


def year_slice(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the four KPI card metrics for the given year."""
    star = filter_by_year(VirtualStarSchema.from_parquet(spark, source_dir), year)
    return build_kpi_cards(aggregate_transactions(star), aggregate_loans(star))


def revenue_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue per branch across all years."""
    star = VirtualStarSchema.from_parquet(spark, source_dir)
    return build_revenue_chart(
        aggregate_transactions(star, "branch_sk"), star.dim_branch
    )


def fraud_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of fraud incidents per month."""
    star = VirtualStarSchema.from_parquet(spark, source_dir)
    return build_fraud_chart(aggregate_transactions(star, "year", "month"))


def defaults_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of defaulted loans per product."""
    star = VirtualStarSchema.from_parquet(spark, source_dir)
    return build_defaults_chart(aggregate_loans(star, "product_sk"), star.dim_product)


def dashboard_year_page(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return all dashboard cards and charts for the given year."""
    return build_dashboard_page(
        spark, VirtualStarSchema.from_parquet(spark, source_dir), year
    )
