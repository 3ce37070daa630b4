"""Deduplication by key.

These operators use aggregates rather than windows. Partial aggregation before the shuffle means a
hot key with a third of all rows costs no more than any other, and unused columns are pruned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    sort_key = F.struct(*order_by)
    aggregates = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def count_occurrences(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts. Nulls are treated as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))
