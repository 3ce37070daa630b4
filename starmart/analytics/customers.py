"""Customer activity and value metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import money_or_zero, zero_if_null, sum_or_zero
from starmart.operators.joins import keep_matched
from starmart.operators.quantiles import compute_exact_quantiles
from starmart.plans import entities
from starmart.plans.entities import CHURN_DAYS
from starmart.schemas import MONEY_TOTAL
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

SCORE_BANDS = 5
TOP_CUSTOMERS = 10
PII_COLUMNS = ("name", "dob", "city")


def aggregate_activity_by_owner(raw: RawSources) -> DataFrame:
    """Aggregate account counts and transaction totals per owner, including unknown customers.

    Transactions are pre-aggregated by account, so the join handles one row per account.
    """
    account_totals = raw.transactions.groupBy("account_id").agg(
        F.count("*").alias("txn_count"),
        F.count_if("is_fraud_flag").alias("flagged_txns"),
        F.sum("amount").alias("net_amount"),
        F.max("txn_date").alias("last_txn_date"),
    )
    return (
        entities.accounts(raw)
        .join(account_totals, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts"),
            *(
                F.sum(name).alias(name)
                for name in ("txn_count", "flagged_txns", "net_amount")
            ),
            F.max("last_txn_date").alias("last_txn_date"),
        )
    )


def _materialize_activity(raw: RawSources) -> tuple[DataFrame, Column]:
    """Return the materialized ``aggregate_activity_by_owner`` result and a days-inactive expression.

    Inactivity is measured from the owner's last transaction to the latest across all owners.
    """
    activity = materialize(aggregate_activity_by_owner(raw), "activity")
    max_txn_date: date | None = activity.agg(F.max("last_txn_date")).first()[0]
    return activity, F.datediff(F.lit(max_txn_date).cast("date"), "last_txn_date")


def build_customer_overview(raw: RawSources, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Build one summary row per customer.

    ``last_txn_date`` and ``churned`` are null for customers with no transactions.
    """
    activity, days_inactive = _materialize_activity(raw)
    loan_totals = raw.loans.groupBy("customer_id").agg(
        F.count("*").alias("applications"),
        F.sum(F.when(F.col("approved"), F.col("loan_amount"))).alias("approved_amount"),
    )
    return (
        entities.get_current_segments(raw)
        .join(activity, "customer_id", "left")
        .join(loan_totals, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            *(
                zero_if_null(name).alias(name)
                for name in ("accounts", "txn_count", "flagged_txns")
            ),
            money_or_zero("net_amount").alias("net_amount"),
            "last_txn_date",
            zero_if_null("applications").alias("applications"),
            money_or_zero("approved_amount").alias("approved_amount"),
            (days_inactive > churn_days).alias("churned"),
        )
    )


def compute_rfm_scores(raw: RawSources, num_bands: int = SCORE_BANDS) -> DataFrame:
    """Compute quantile-based RFM scores for customers with transactions.

    A customer strictly outranks at least k / ``num_bands`` of customers if and only if their value
    exceeds the k-th cut point. Exact cut points therefore avoid a global ranking, and ties get the
    same score.
    """
    activity, days_inactive = _materialize_activity(raw)
    owner_metrics = activity.where(F.col("txn_count") > 0).select(
        "customer_id",
        days_inactive.alias("idle_days"),
        "txn_count",
        money_or_zero("net_amount").alias("net_amount"),
    )
    customers = materialize(
        keep_matched(owner_metrics, raw.customers, "customer_id"), "rfm"
    )
    metric_exprs = {
        "recency_score": -F.col("idle_days"),
        "frequency_score": F.col("txn_count"),
        "value_score": F.col("net_amount"),
    }
    values = customers.select(
        *(expr.cast(MONEY_TOTAL).alias(n) for n, expr in metric_exprs.items())
    )
    values = values.unpivot([], list(metric_exprs), "score", "merit")
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for name, _, cut_point in compute_exact_quantiles(
        values, ["score"], "merit", num_bands
    ).collect():
        scores[name] += (metric_exprs[name] > cut_point).cast("int")
    return customers.withColumns(scores)


def rank_top_customers(raw: RawSources, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the ``top_n`` customers by net amount for each branch and year.

    Spark applies the limit within each task before the window shuffle, so even a large branch
    shuffles at most ``top_n`` rows per year from each task.
    """
    totals = (
        entities.get_customer_transactions(entities.filter_known_branches(raw))
        .groupBy("branch_id", F.year("txn_date").alias("year"), "customer_id")
        .agg(F.count("*").alias("txn_count"), sum_or_zero("amount").alias("net_amount"))
    )
    branch_year_window = Window.partitionBy("branch_id", "year")
    rank_window = branch_year_window.orderBy(F.desc("net_amount"), "customer_id")
    rank = F.row_number().over(rank_window).alias("place")
    ranked = totals.select(
        "branch_id", "year", rank, "customer_id", "txn_count", "net_amount"
    )
    return ranked.where(F.col("place") <= top_n)


def build_masked_branch_view(raw: RawSources) -> DataFrame:
    """List each branch's account holders, masking PII unless they are in the branch's province."""
    branches = raw.branches.select(
        "branch_id", F.col("province").alias("branch_province")
    )
    is_same_province = F.coalesce(
        F.col("branch_province") == F.col("province"), F.lit(False)
    )
    return (
        keep_matched(entities.accounts(raw), raw.branches, "branch_id")
        .groupBy("branch_id", "customer_id")
        .agg(F.count("*").alias("accounts"))
        .join(entities.get_current_records(raw.customers), "customer_id")
        .join(branches.distinct(), "branch_id")
        .select(
            "branch_id",
            "customer_id",
            "accounts",
            "segment",
            (~is_same_province).alias("masked"),
            *(
                F.when(is_same_province, F.col(name)).alias(name)
                for name in PII_COLUMNS
            ),
        )
    )


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine each customer's accounts, transactions, loans and churn status in one row."""
    return build_customer_overview(RawSources.from_parquet(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each transacting customer from 1 to 5 on recency, frequency and net value."""
    return compute_rfm_scores(RawSources.from_parquet(spark, source_dir))


def top_customers_per_branch(
    spark: SparkSession, source_dir: str, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """List the top customers by net amount for each branch and year."""
    return rank_top_customers(RawSources.from_parquet(spark, source_dir), top_n)


def masked_customer_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each branch's own customers, masking PII for those in other provinces."""
    return build_masked_branch_view(RawSources.from_parquet(spark, source_dir))
