"""Deterministic sampling with an exact sample size."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import draws
from starmart.operators.ordering import add_row_number


def sample_size(population: int, fraction: float) -> int:
    """Return ``population * fraction`` as an integer, rounding half to even."""
    return round(population * Fraction(str(fraction)))


def exact_sample(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` distinct rows, without replacement.

    Rows with equal keys must be exact duplicates. Each key gets a seeded random score and the
    lowest scores are selected, so the sample doesn't depend on input order, partitioning or
    duplicates. Only candidate rows with a score below a threshold are sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    population = df.select(*keys).distinct().count()
    size = sample_size(population, fraction)
    if size == 0:
        return df.where(F.lit(False))

    score = draws.uniform(seed, "sample", *keys)
    threshold = (size + 6 * math.sqrt(size) + 10) / population
    while True:
        ranked_df = add_row_number(
            df.where(score < threshold).distinct(), [score, *keys], "_place"
        )
        if ranked_df.count() >= size:
            return ranked_df.where(F.col("_place") <= size).drop("_place")
        threshold *= 2
