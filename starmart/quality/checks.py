"""Building blocks for quality checks: single-row metrics and the log rows derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.functions.text import is_missing
from starmart.operators.dedup import count_occurrences
from starmart.operators.joins import flag_matched


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between a source and its stored output."""


def reconcile_row_counts(source_name: str, received: int, **parts: int) -> None:
    """Raise ``ReconciliationError`` unless the row counts in ``parts`` sum to ``received``."""
    if sum(parts.values()) != received:
        breakdown = ", ".join(f"{count} {part}" for part, count in parts.items())
        raise ReconciliationError(
            f"{source_name}: received {received} rows but stored {breakdown}"
        )


@dataclass(frozen=True)
class Check:
    """One audit log entry, defined as column expressions over a row of metrics.

    Without a ``passed`` condition, the check only records its observed value and always passes.
    """

    number: int
    name: str
    table: str
    observed: Column
    detail: Column
    passed: Column | None = None


def evaluate_checks(metrics_df: DataFrame, *checks: Check) -> DataFrame:
    """Evaluate checks against a single row of metrics, returning one row per check."""
    result_structs = [
        F.struct(
            F.lit(check.number).alias("check_no"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.table).alias("table_name"),
            (F.lit(True) if check.passed is None else check.passed).alias("passed"),
            check.observed.cast("bigint").alias("observed"),
            check.detail.alias("detail"),
        )
        for check in checks
    ]
    return metrics_df.select(F.inline(F.array(*result_structs)))


def measure_duplicates(df: DataFrame, text_column: str) -> DataFrame:
    """Count distinct rows, duplicate rows, and distinct rows where ``text_column`` is missing."""
    return count_occurrences(df).agg(
        F.count("*").alias("distinct_rows"),
        zero_if_null(F.sum(F.col("copies") - 1)).alias("repeated_rows"),
        F.count_if(is_missing(text_column)).alias("missing_values"),
    )


def measure_versions(dimension_df: DataFrame, key: str) -> DataFrame:
    """Count the versions, current versions and distinct keys of an SCD Type 2 dimension."""
    return dimension_df.agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_distinct(key).alias("keys"),
    )


def measure_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count all rows, and the orphan rows whose key is null or not in ``parent_df``."""
    key_counts = flag_matched(df.groupBy(key).count(), parent_df, key, "known")
    return key_counts.agg(
        zero_if_null(F.sum("count")).alias("checked_rows"),
        zero_if_null(F.sum(F.when(~F.col("known"), F.col("count")))).alias(
            "orphan_rows"
        ),
    )


def measure_calendar(dim_date: DataFrame) -> DataFrame:
    """Return the day count and the first and last dates of the date dimension."""
    return dim_date.agg(
        F.count("*").alias("days"),
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
    )
