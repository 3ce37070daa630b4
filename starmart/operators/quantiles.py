"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.scratch import materialize

SKETCH_ACCURACY = 10_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    parts: int,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact quantiles that divide each group into ``parts`` equal parts.

    Returns one row per group and ``cut`` from 1 to ``parts - 1``, holding the value at rank
    ``ceil(n * cut / parts)`` among the group's n non-null values. Keys must not be null.

    Spark's exact ``percentile`` collects all of a group's values in one task. Here a mergeable
    sketch, whose rank error is at most ``n / accuracy``, first bounds each quantile. A second pass
    only counts the values below the lower bound, and sorts the few distinct ones within the bounds.
    """
    margin = 2 / accuracy
    probabilities = [
        min(max(cut / parts + sign * margin, 0.0), 1.0)
        for cut in range(1, parts)
        for sign in (-1, 1)
    ]
    values_df = df.select(*keys, value_col).where(F.col(value_col).isNotNull())
    # Casting to double preserves order, so it can't move a value across a bound.
    double_value = F.col(value_col).cast("double")
    bounds_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.percentile_approx(double_value, probabilities, accuracy).alias("_ends"),
    )
    cut = F.col("cut")
    targets_df = bounds_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(parts - 1)))
    ).select(
        *keys,
        cut,
        F.expr(f"(_size * cut + {parts - 1}) DIV {parts}").alias("_position"),
        F.get("_ends", 2 * cut - 2).alias("_low"),
        F.get("_ends", 2 * cut - 1).alias("_high"),
    )

    value_in_bounds = F.when(double_value >= F.col("_low"), F.col(value_col))
    histogram = (
        skew_join(values_df, materialize(targets_df, "brackets"), keys)
        .where(double_value <= F.col("_high"))
        .groupBy(*keys, "cut", "_position", value_in_bounds.alias(value_col))
        .count()
    )
    cumulative_window = Window.partitionBy(*keys, "cut").orderBy(
        F.asc_nulls_first(value_col)
    )
    cumulative_count = F.col("_reached")
    quantile = F.min_by(
        value_col, F.when(cumulative_count >= F.col("_position"), cumulative_count)
    )
    return (
        histogram.withColumn("_reached", F.sum("count").over(cumulative_window))
        .groupBy(*keys, "cut")
        .agg(
            F.coalesce(
                quantile, F.raise_error("A cut point lies outside its bracket")
            ).alias(value_col)
        )
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the lower median of each group's non-null values as ``output_col``."""
    return compute_exact_quantiles(df, keys, value_col, parts=2).select(
        *keys, F.col(value_col).alias(output_col)
    )
