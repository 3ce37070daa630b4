"""Monthly transaction volume forecasts by branch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import keep_matched
from starmart.plans import entities
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

FIRST_MONTH = date(2025, 10, 1)
HORIZON_MONTHS = 3
# Monthly exponential decay factor for weighting past volumes in a branch's share.
SHARE_DECAY = 0.85


def forecast_bank_total(history: list[int], horizon: int) -> list[float]:
    """Forecast each month as the same month of the prior year, scaled by year-over-year growth.

    With 12 months of history or fewer, fall back to the mean of the last three months.
    """
    if len(history) <= 12:
        recent = history[-3:] or [0]
        return [sum(recent) / len(recent)] * horizon
    comparison_months = min(12, len(history) - 12)
    prior_year_total = sum(history[-comparison_months - 12 : -12])
    growth = (
        sum(history[-comparison_months:]) / prior_year_total
        if prior_year_total
        else 1.0
    )
    series = [float(volume) for volume in history]
    for _ in range(horizon):
        series.append(series[-12] * growth)
    return series[-horizon:]


def forecast_by_branch(
    raw: RawSources, first_month: date = FIRST_MONTH, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast branch volumes using only data before ``first_month``, and include the actuals.

    A single branch's series is too noisy to estimate seasonality, so the forecast is top-down:
    trend and seasonality come from the bank total, which is allocated by recent branch share.
    """
    origin = month_index(F.lit(first_month))
    month_offset = F.col("ahead")
    txns = entities.booked(raw).withColumn("ahead", month_index("txn_date") - origin)
    monthly_counts = txns.groupBy("branch_id", "ahead").count()
    volumes = materialize(
        keep_matched(monthly_counts, raw.branches, "branch_id"), "volumes"
    )
    past_volumes = volumes.where(month_offset < 0)

    bank_totals = dict(past_volumes.groupBy("ahead").sum("count").collect())
    history = [
        bank_totals.get(month, 0) for month in range(min(bank_totals, default=0), 0)
    ]
    bank_forecast = forecast_bank_total(history, horizon)
    bank_weight = sum(
        volume * SHARE_DECAY**-month for month, volume in sorted(bank_totals.items())
    )
    branch_weight = F.sum(F.col("count") * F.pow(F.lit(SHARE_DECAY), -month_offset))
    shares = past_volumes.groupBy("branch_id").agg(
        F.try_divide(branch_weight, F.lit(bank_weight)).alias("share")
    )
    return (
        raw.branches.select("branch_id")
        .distinct()
        .select(
            "branch_id", F.posexplode(F.lit(bank_forecast)).alias("ahead", "bank_txns")
        )
        .join(shares, "branch_id", "left")
        .join(volumes, ["branch_id", "ahead"], "left")
        .select(
            "branch_id",
            month_start(origin + month_offset).alias("month_start"),
            zero_if_null("count").alias("actual_txns"),
            (zero_if_null("share") * F.col("bank_txns")).alias("forecast_txns"),
        )
    )


def branch_volume_forecast(
    spark: SparkSession, source_dir: str, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Forecast each branch's transactions for the three months from ``first_month``."""
    return forecast_by_branch(RawSources.from_parquet(spark, source_dir), first_month)
