"""Calendars and monthly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.operators.tables import union_all


def get_date_range(*date_dfs: DataFrame) -> DataFrame:
    """Return one row with ``first_day`` and ``last_day`` across single-column date DataFrames."""
    days = union_all(df.toDF("day") for df in date_dfs)
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def calendar(date_range: DataFrame) -> DataFrame:
    """Build one row per day of a ``get_date_range`` result (inclusive), or none if it is empty."""
    day = "full_date"
    return date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias(day)
    ).select(
        dates.date_key(day).alias("date_id"),
        day,
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        dates.day_name(day).alias("day_of_week"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def compute_monthly_running_totals(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], last_month: Column
) -> DataFrame:
    """Compute month-end running totals from signed deltas dated by the month index ``month``.

    Each group gets a row for every month from its first delta to ``last_month``. Deltas are
    pre-aggregated, so the window processes one row per group and month.
    """
    month_window = Window.partitionBy(*keys).orderBy("month")
    monthly_deltas = deltas.groupBy(*keys, "month").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    totals = monthly_deltas.select(
        *keys,
        "month",
        F.lead("month").over(month_window).alias("next_change"),
        *(F.sum(m).over(month_window).alias(m) for m in measures),
    ).withColumn("until", F.coalesce(F.col("next_change") - 1, last_month))
    return totals.select(
        *keys, F.explode(F.sequence("month", "until")).alias("month"), *measures
    )
