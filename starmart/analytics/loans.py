"""Credit review: loan vintages and applicants' pre-application activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import money_or_zero, zero_if_null, sum_or_zero
from starmart.operators.joins import skew_join, keep_matched
from starmart.operators.quantiles import lower_median
from starmart.operators.tables import union_all
from starmart.plans import entities
from starmart.sources.raw import RawSources

LOOKBACK_DAYS = 90


def aggregate_vintages(raw: RawSources) -> DataFrame:
    """Count applications by product and quarter, with approved loans' amounts, defaults and rates."""
    vintage_keys = ["product_id", "year", "quarter"]
    loans = keep_matched(raw.loans, raw.products, "product_id").withColumns(
        {"year": F.year("app_date"), "quarter": F.quarter("app_date")}
    )
    approved = F.col("approved")
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    defaulted = approved & F.col("defaulted")
    weight = F.when(approved & (amount > 0) & rate.isNotNull(), amount)
    totals = loans.groupBy(*vintage_keys).agg(
        F.count("*").alias("applications"),
        F.count_if(approved).alias("approved_loans"),
        F.count_if(defaulted).alias("defaults"),
        sum_or_zero(F.when(approved, amount)).alias("approved_amount"),
        sum_or_zero(F.when(defaulted, amount)).alias("defaulted_amount"),
        (F.sum(weight * rate).cast("double") / F.sum(weight).cast("double")).alias(
            "weighted_rate"
        ),
    )
    medians = lower_median(
        loans.where(approved), vintage_keys, "loan_amount", "median_amount"
    )
    output_cols = [
        *totals.drop("weighted_rate").columns,
        "median_amount",
        "weighted_rate",
    ]
    return totals.join(medians, vintage_keys, "left").select(*output_cols)


def compute_prior_activity(raw: RawSources, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Summarize the applicant's transactions over the ``days`` days before each application.

    Joining applications to transactions would cause row explosion for high-volume customers.
    Instead, both are aggregated to one row per customer and day, then summed over a sliding window.
    """
    customer_day_keys = ["customer_id", "day"]
    amount = F.col("amount")
    applications = raw.loans.select(
        "application_id", "customer_id", F.unix_date("app_date").alias("day")
    )
    lookback_ranges = applications.groupBy("customer_id").agg(
        (F.min("day") - days).alias("first_day"), (F.max("day") - 1).alias("last_day")
    )
    owners = entities.accounts(raw).select("account_id", "customer_id")
    transactions = (
        skew_join(
            raw.transactions,
            skew_join(owners, lookback_ranges, "customer_id"),
            "account_id",
        )
        .withColumn("day", F.unix_date("txn_date"))
        .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .select(*customer_day_keys, "is_fraud_flag", amount)
    )
    daily_activity = (
        union_all(
            [transactions, applications.dropna(subset="customer_id")], fill_columns=True
        )
        .groupBy(*customer_day_keys)
        .agg(
            F.count("application_id").alias("applications"),
            F.count_if(F.col("application_id").isNull()).alias("txn_count"),
            F.count_if("is_fraud_flag").alias("flagged_txns"),
            F.sum(F.when(amount > 0, amount)).alias("inflow"),
            F.sum(F.when(amount < 0, -amount)).alias("outflow"),
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("day")
    lookback_window = customer_window.rangeBetween(-days, -1)
    history_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    count_cols = ("txn_count", "flagged_txns")
    flow_cols = ("inflow", "outflow")
    prior_activity = daily_activity.select(
        *customer_day_keys,
        "applications",
        *(
            F.sum(name).over(lookback_window).alias(name)
            for name in (*count_cols, *flow_cols)
        ),
        F.sum("applications").over(history_window).alias("prior_applications"),
    ).where(F.col("applications") > 0)
    return skew_join(applications, prior_activity, customer_day_keys, "left").select(
        "application_id",
        *(zero_if_null(name).alias(name) for name in count_cols),
        *(money_or_zero(name).alias(name) for name in flow_cols),
        zero_if_null("prior_applications").alias("prior_applications"),
    )


def loan_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approvals, exposure, losses and pricing by product and quarter of application."""
    return aggregate_vintages(RawSources.from_parquet(spark, source_dir))


def loan_prior_activity(
    spark: SparkSession, source_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Enrich loan applications with the applicant's recent banking activity, for credit review."""
    return compute_prior_activity(RawSources.from_parquet(spark, source_dir), days)
