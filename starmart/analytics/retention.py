"""Customer retention analytics: monthly churn, cohort retention and projected lifetime value.

All metrics start from one row per customer and active month. This bounds each customer's window
partition by the number of months, regardless of transaction volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import zero_if_null, percent
from starmart.operators.calendar import compute_monthly_running_totals
from starmart.plans import entities
from starmart.plans.entities import CHURN_DAYS
from starmart.sources.raw import RawSources

MAX_IDLE_MONTHS = 4
MONTHLY_DISCOUNT = 0.99


def get_active_months(raw: RawSources) -> DataFrame:
    """Return one row per customer and active month, with ``first_month`` and ``next_month``."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        entities.get_customer_transactions(raw)
        .groupBy("customer_id", "segment", month_index("txn_date").alias("month"))
        .agg(F.max("txn_date").alias("last_date"), F.sum("amount").alias("net_amount"))
        .withColumn("first_month", F.min("month").over(customer_window))
        .withColumn("next_month", F.lead("month").over(customer_window))
    )


def _latest_booked_date(raw: RawSources) -> Column:
    return F.lit(entities.get_latest_booked_date(raw)).cast("date")


def compute_monthly_churn(raw: RawSources, idle_days: int = CHURN_DAYS) -> DataFrame:
    """Count total and churned customers per segment at each month end.

    The final month is reported as of the latest booked date. Counts are running totals of
    acquisition, churn and reactivation events, which avoids a row per customer per month end.
    """
    latest_date = _latest_booked_date(raw)
    churn_date = F.date_add("last_date", idle_days + 1)
    churn_month = month_index(churn_date)
    next_month = F.col("next_month")
    is_churned = (churn_date <= latest_date) & (
        next_month.isNull() | (churn_month < next_month)
    )

    def build_event(
        condition: Column, month: Column, customers: int, churned: int
    ) -> Column:
        deltas = F.lit(customers).alias("customers"), F.lit(churned).alias("churned")
        return F.struct(F.when(condition, month).alias("month"), *deltas)

    events = F.array(
        build_event(
            F.col("month") == F.col("first_month"),
            F.col("month"),
            customers=1,
            churned=0,
        ),
        build_event(is_churned, churn_month, customers=0, churned=1),
        build_event(is_churned, next_month, customers=0, churned=-1),
    )
    events_df = (
        get_active_months(raw)
        .select("segment", F.inline(events))
        .dropna(subset="month")
    )
    totals_df = compute_monthly_running_totals(
        events_df, ["segment"], ["customers", "churned"], month_index(latest_date)
    )
    return totals_df.select(
        F.least(F.last_day(month_start(F.col("month"))), latest_date).alias("as_of"),
        "segment",
        "customers",
        "churned",
        percent(F.col("churned"), F.col("customers")).alias("churn_rate_pct"),
    )


def compute_cohort_retention(raw: RawSources) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by first transaction month."""
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        get_active_months(raw)
        .groupBy(
            "first_month", (F.col("month") - F.col("first_month")).alias("months_since")
        )
        .agg(F.count("*").alias("active_customers"))
        .select(month_start(F.col("first_month")).alias("cohort_month"), "*")
        .drop("first_month")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def aggregate_idle_states(raw: RawSources, cap: int) -> DataFrame:
    """Aggregate idle-state transition counts and mean active-month ``earning`` per segment.

    For each state i (idle months, up to ``cap``), ``months_i`` counts the customer-months in that
    state, ``steps_i`` those with an observed next month, and ``returns_i`` those followed by an
    active month.
    """
    run_end = F.coalesce("next_month", month_index(_latest_booked_date(raw)) + 1)
    # A run is an active month plus the consecutive idle months that follow it.
    runs_df = get_active_months(raw).withColumn("length", run_end - F.col("month"))
    run_length = F.col("length")
    has_returned = F.col("next_month").isNotNull()
    months_at_cap = F.sum(F.greatest(run_length - cap, F.lit(0)))
    count_exprs = []
    for state in range(cap + 1):
        months = F.count_if(run_length > state) if state < cap else months_at_cap
        ends_in_state = F.least(run_length - 1, F.lit(cap)) == state
        count_exprs += [
            months.alias(f"months_{state}"),
            (months - F.count_if(ends_in_state & ~has_returned)).alias(
                f"steps_{state}"
            ),
            F.count_if(ends_in_state & has_returned).alias(f"returns_{state}"),
        ]
    avg_earning = zero_if_null(F.sum("net_amount")).cast("double") / F.count("*")
    return runs_df.groupBy("segment").agg(avg_earning.alias("earning"), *count_exprs)


def projected_value(
    raw: RawSources, cap: int = MAX_IDLE_MONTHS, discount: float = MONTHLY_DISCOUNT
) -> DataFrame:
    """Compute discounted customer value using a Markov chain over idle months.

    Only active months generate earnings. Each state transitions to either the active state or the
    next idle state (up to ``cap``), so no linear solver is needed. Back substitution from the last
    state gives each state's ``worth`` as a fraction of the active state's value.
    """
    segments_df = aggregate_idle_states(raw, cap)
    for state in range(cap, -1, -1):
        return_prob = F.try_divide(f"returns_{state}", f"steps_{state}")
        if state == cap:
            value_ratio = discount * return_prob / (1 - discount * (1 - return_prob))
        else:
            value_ratio = discount * (
                return_prob + (1 - return_prob) * F.col(f"worth_{state + 1}")
            )
        # Treat states with no observed outgoing transitions as absorbing.
        absorbing_ratio = discount if state == 0 else 0.0
        segments_df = segments_df.withColumn(
            f"worth_{state}", F.coalesce(value_ratio, F.lit(absorbing_ratio))
        )

    active_value = F.col("earning") / (1 - F.col("worth_0"))
    states = [
        F.struct(
            F.lit(state).alias("idle_months"),
            F.col(f"months_{state}").alias("customer_months"),
            (active_value * (F.col(f"worth_{state}") if state else 1)).alias(
                "projected_value"
            ),
        )
        for state in range(cap + 1)
    ]
    return segments_df.select("segment", F.inline(F.array(*states))).where(
        "customer_months > 0"
    )


def churn_by_month(
    spark: SparkSession, source_dir: str, idle_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the month-end churn rate for each segment."""
    return compute_monthly_churn(RawSources.from_parquet(spark, source_dir), idle_days)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention over time for each monthly cohort of new customers."""
    return compute_cohort_retention(RawSources.from_parquet(spark, source_dir))


def projected_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project a customer's discounted future value from their segment and idle months."""
    return projected_value(RawSources.from_parquet(spark, source_dir))
