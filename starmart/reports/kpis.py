"""The seven executive KPIs.

Each KPI takes a stored or virtual star schema and aggregates the fact table before joining any
dimension. Revenue is the net sum of signed amounts. A customer's full history is attributed to
their current segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    date_from_key,
    month_from_key,
    year_from_key,
    format_month,
    format_year,
)
from starmart.functions.measures import (
    zero_if_null,
    percent,
    percent_change,
    ratio,
    total,
)
from starmart.plans.entities import CHURN_DAYS
from starmart.plans.star import AnyStarSchema, VirtualStarSchema
from starmart.schemas import MONEY, MONEY_TOTAL


def with_year_and_month(fact: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from the date key, avoiding a join to the date dimension."""
    return fact.withColumns(
        {"year": year_from_key("date_id"), "month": month_from_key("date_id")}
    )


def revenue_by_month(star: AnyStarSchema) -> DataFrame:
    """Return transaction count and revenue per branch name, product name and month.

    Branches or products that share a name are grouped together.
    """
    return (
        with_year_and_month(star.fact_transactions)
        .groupBy("branch_sk", "product_sk", "year", "month")
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("amount"))
        .join(star.dim_branch, "branch_sk")
        .join(star.dim_product, "product_sk")
        .groupBy("branch_name", "product_name", "year", "month")
        .agg(
            F.sum("txn_count").alias("txn_count"), total("amount").alias("total_amount")
        )
    )


def monthly_revenue(star: AnyStarSchema) -> DataFrame:
    """Return ``revenue_by_month`` sorted chronologically, then by descending revenue."""
    return revenue_by_month(star).orderBy(
        "year", "month", F.desc_nulls_last("total_amount")
    )


def churn_rate(star: AnyStarSchema, idle_days: int = CHURN_DAYS) -> DataFrame:
    """Return the percentage of transacting customers inactive for more than ``idle_days``.

    Inactivity is measured up to the latest transaction in the fact table, even if that transaction
    has no customer.
    """
    customers = star.current_customers.select("customer_sk", "customer_id")
    last_seen = (
        star.customer_activity.join(customers, "customer_sk", "left")
        .groupBy("last_date_id")
        .agg(F.count("customer_id").alias("customers"))
    )
    # The unpartitioned window is safe: there is one row per day, regardless of customer count.
    day = date_from_key("last_date_id")
    idle_df = last_seen.withColumn(
        "idle", F.datediff(F.max(day).over(Window.partitionBy()), day)
    )
    churned = zero_if_null(F.sum(F.when(F.col("idle") > idle_days, F.col("customers"))))
    return idle_df.agg(percent(churned, F.sum("customers")).alias("churn_rate_pct"))


def loan_default_rate(star: AnyStarSchema) -> DataFrame:
    """Return approved-loan default rates per product name and branch province, highest first."""
    loans = F.sum("loans")
    defaults = F.sum("defaults")
    return (
        star.fact_loan_applications.where("approved")
        .groupBy("branch_sk", "product_sk")
        .agg(F.count("*").alias("loans"), F.count_if("defaulted").alias("defaults"))
        .join(star.dim_branch, "branch_sk")
        .join(star.dim_product, "product_sk")
        .groupBy("product_name", "province")
        .agg(
            loans.alias("total_approved_loans"),
            defaults.alias("defaults"),
            percent(defaults, loans).alias("default_rate_pct"),
        )
        .orderBy(F.desc("default_rate_pct"))
    )


def fraud_rate(star: AnyStarSchema) -> DataFrame:
    """Return the percentage of transactions flagged as fraud per month."""
    return (
        with_year_and_month(star.fact_transactions)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("total_txns"),
            F.count_if("is_fraud_flag").alias("flagged_txns"),
        )
        .withColumn(
            "fraud_rate_pct",
            percent(F.col("flagged_txns"), F.col("total_txns"), places=3),
        )
        .orderBy("year", "month")
    )


def average_transaction_by_segment(star: AnyStarSchema) -> DataFrame:
    """Return the transaction count and average amount per segment, highest average first."""
    mean = ratio(F.sum("net_amount"), F.sum("amounts")).cast(MONEY)
    return (
        star.customer_activity.join(star.current_customers, "customer_sk")
        .groupBy("segment")
        .agg(F.sum("txn_count").alias("txn_count"), mean.alias("avg_txn_value"))
        .orderBy(F.desc_nulls_last("avg_txn_value"))
    )


def account_growth(star: AnyStarSchema, by: Sequence[str] = ()) -> DataFrame:
    """Return accounts opened per month and the growth over the previous month with openings.

    Accounts of any status are counted, and those with a null opening date sort first. ``by`` lists
    additional account columns to group by.
    """
    new_accounts = F.col("new_accounts")
    prev_accounts = F.col("prev_month_accounts")
    # Each window partition has only one row per month.
    month_window = Window.partitionBy(*by).orderBy("month")
    return (
        star.dim_account.groupBy(*by, F.trunc("open_date", "month").alias("month"))
        .agg(F.count("*").alias("new_accounts"))
        .withColumn("prev_month_accounts", F.lag(new_accounts).over(month_window))
        .select(
            *by,
            format_year("month").alias("yr"),
            format_month("month").alias("mo"),
            new_accounts,
            prev_accounts,
            percent_change(new_accounts, prev_accounts).alias("mom_growth_pct"),
        )
        .orderBy(*by, "yr", "mo")
    )


def lifetime_value(star: AnyStarSchema) -> DataFrame:
    """Return the average net total of transacting customers per segment, highest first."""
    mean = ratio(F.sum("net_amount"), F.count("net_amount")).cast(MONEY_TOTAL)
    return (
        star.customer_activity.join(star.current_customers, "customer_sk")
        .groupBy("segment")
        .agg(mean.alias("avg_customer_lifetime_value"))
        .orderBy(F.desc_nulls_last("avg_customer_lifetime_value"))
    )


KPIS = {
    "kpi_monthly_revenue": monthly_revenue,
    "kpi_churn_rate": churn_rate,
    "kpi_loan_default_rate": loan_default_rate,
    "kpi_fraud_rate": fraud_rate,
    "kpi_avg_txn_by_segment": average_transaction_by_segment,
    "kpi_account_growth": account_growth,
    "kpi_lifetime_value": lifetime_value,
}


def kpi_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly transaction volume and net revenue by branch and product."""
    return monthly_revenue(VirtualStarSchema.from_parquet(spark, source_dir))


def kpi_churn_rate(
    spark: SparkSession, source_dir: str, idle_days: int = CHURN_DAYS
) -> DataFrame:
    """Report the percentage of transacting customers who have become inactive."""
    return churn_rate(VirtualStarSchema.from_parquet(spark, source_dir), idle_days)


def kpi_loan_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the default rate of approved loans by product and province."""
    return loan_default_rate(VirtualStarSchema.from_parquet(spark, source_dir))


def kpi_fraud_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the percentage of transactions flagged as fraud per month."""
    return fraud_rate(VirtualStarSchema.from_parquet(spark, source_dir))


def kpi_avg_txn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average transaction value of each customer segment."""
    return average_transaction_by_segment(
        VirtualStarSchema.from_parquet(spark, source_dir)
    )


def kpi_account_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report new accounts per month and their month-over-month growth."""
    return account_growth(VirtualStarSchema.from_parquet(spark, source_dir))


def account_growth_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report new accounts per month, and their growth, for each home branch."""
    return account_growth(
        VirtualStarSchema.from_parquet(spark, source_dir), by=["branch_id"]
    )


def kpi_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average net transaction total per customer in each segment."""
    return lifetime_value(VirtualStarSchema.from_parquet(spark, source_dir))
