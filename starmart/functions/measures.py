"""Monetary totals, averages and percentages using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0."""
    return zero_if_null(amount).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, which sort and subtract much faster than decimals."""
    return (F.col(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal(19,2) amount."""
    return (cents.cast("decimal(19,0)") / 100).cast("decimal(19,2)")


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide by a count, rounding half away from zero to ``places`` decimal places.

    Spark rounds a wide decimal quotient to six places, and double rounding can be off by one in
    the last digit. To avoid this, the quotient is first truncated exactly to ``places + 1`` places.
    The numerator may have at most ``places + 1`` decimal places. A zero denominator returns null.
    """
    scale_factor = 10 ** (places + 1)
    scaled = (numerator.cast(f"decimal(32,{places + 1})") * scale_factor).cast(
        "decimal(38,0)"
    )
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """Return ``part`` as a percentage (0-100) of ``whole``, or null if ``whole`` is 0."""
    return ratio(part * 100, whole, places).cast(f"decimal({places + 3},{places})")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change between two counts, or null if ``previous`` is null or 0."""
    return ratio((current - previous) * 100, previous).cast("decimal(18,2)")
