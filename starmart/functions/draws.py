"""Deterministic pseudorandom draws derived from a seed, a label and a row key.

``rand`` depends on partitioning and row order, so task retries can produce different values. These
expressions return the same value for a row regardless of where or when it is computed.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, label: str, *key_cols: Column | str) -> Column:
    """Return a uniform draw in [0, 1). Draws with different labels are independent."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{label}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def integer_between(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def date_between(draw: Column, start: date, end: date) -> Column:
    """Map a uniform draw to a date between ``start`` and ``end``, inclusive."""
    return F.date_add(
        F.lit(start), integer_between(draw, 0, (end - start).days).cast("int")
    )


def exponential(draw: Column, mean: float) -> Column:
    """Map a uniform draw to an exponentially distributed value with the given mean."""
    return -mean * F.log1p(-draw)


def choice(draw: Column, values: Sequence[str]) -> Column:
    """Select one of the values with equal probability."""
    return F.get(F.lit(list(values)), F.floor(draw * len(values)).cast("int"))


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Select a key with probability proportional to its weight."""
    cum_weights = list(accumulate(weights.values()))
    return F.coalesce(
        *(
            F.when(draw < bound / cum_weights[-1], value)
            for value, bound in zip(weights, cum_weights)
        )
    )
