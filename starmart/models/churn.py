"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models import logistic
from starmart.models.logistic import Features, log_bucket
from starmart.plans import entities
from starmart.plans.entities import CHURN_DAYS
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

RECENT_DAYS = (30, 90, 180, 365)


def histories(raw: RawSources, cutoffs: dict[str, date]) -> DataFrame:
    """Aggregate each customer's activity before each cutoff, prefixing columns with its name.

    Also returns ``last_date``, the customer's latest transaction date regardless of cutoff. All
    cutoffs are computed in a single scan.
    """
    txn_date = F.col("txn_date")
    # Metric name -> (account-level aggregate, function that rolls it up to customer level).
    metrics = {"last_date": (F.max(txn_date), F.max)}
    for name, cutoff in cutoffs.items():
        days_before = F.when(txn_date < cutoff, F.datediff(F.lit(cutoff), txn_date))
        metrics[f"{name}_idle_days"] = F.min(days_before), F.min
        metrics[f"{name}_known_days"] = F.max(days_before), F.max
        metrics[f"{name}_txns"] = F.count(days_before), F.sum
        for days in RECENT_DAYS:
            metrics[f"{name}_txns_{days}"] = F.count_if(days_before <= days), F.sum
    return (
        raw.transactions.groupBy("account_id")
        .agg(*(account_agg.alias(name) for name, (account_agg, _) in metrics.items()))
        .join(entities.accounts(raw), "account_id")
        .groupBy("customer_id")
        .agg(*(rollup_fn(name).alias(name) for name, (_, rollup_fn) in metrics.items()))
        .join(entities.get_customer_ids(raw), "customer_id")
    )


def build_churn_features(cutoff_name: str) -> Features:
    """Build churn features from the ``histories`` columns for the named cutoff."""

    def get_metric(name: str) -> Column:
        return F.col(f"{cutoff_name}_{name}")

    idle_days = get_metric("idle_days")
    tenure_days = get_metric("known_days")
    txns = get_metric("txns")
    # Annual transaction rate while active. Adding 30 days stops one busy day from inflating it.
    txns_per_year = txns * 365 / (tenure_days - idle_days + 30)
    return {
        "idle": log_bucket(idle_days),
        "known": log_bucket(tenure_days, steps_per_doubling=1),
        "pace": log_bucket(txns_per_year),
        "txns_missed": log_bucket(txns_per_year * idle_days / 365),
        **{
            f"txns_{days}": log_bucket(get_metric(f"txns_{days}"), 1)
            for days in RECENT_DAYS
        },
    }


def score_churn(raw: RawSources, idle_days: int = CHURN_DAYS) -> DataFrame:
    """Score customers as of ``idle_days`` before the latest transaction, with actual outcomes.

    The model is trained on a snapshot from one period earlier, whose labels are all known by the
    scoring cutoff. Data dated on or after that cutoff cannot leak into a score.
    """
    latest_date = entities.get_latest_booked_date(raw) or date.max
    score_cutoff = latest_date - timedelta(days=idle_days)
    train_cutoff = score_cutoff - timedelta(days=idle_days + 1)
    customers = materialize(
        histories(raw, {"then": train_cutoff, "now": score_cutoff}), "histories"
    )

    label = F.col("now_txns") == F.col("then_txns")
    model = logistic.fit(
        customers.where("then_txns > 0"), build_churn_features("then"), label
    )
    return customers.where("now_txns > 0").select(
        "customer_id",
        (F.col("last_date") < score_cutoff).alias("churned"),
        model.probability(build_churn_features("now")).alias("score"),
    )


def churn_model(
    spark: SparkSession, source_dir: str, idle_days: int = CHURN_DAYS
) -> DataFrame:
    """Predict each customer's probability of making no transactions in the next period."""
    return score_churn(RawSources.from_parquet(spark, source_dir), idle_days)
