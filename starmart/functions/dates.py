"""Date keys and calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def start_of(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_from_key(key_col: str) -> Column:
    """Extract the year from a yyyyMMdd date key."""
    return F.expr(f"CAST(`{key_col}` DIV 10000 AS int)")


def month_from_key(key_col: str) -> Column:
    """Extract the month (1-12) from a yyyyMMdd date key."""
    return year_month_from_key(key_col) % 100


def year_month_from_key(key_col: str) -> Column:
    """Extract the yyyyMM integer from a yyyyMMdd date key."""
    return F.expr(f"CAST(`{key_col}` DIV 100 AS int)")


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd date key to a date."""
    return F.make_date(
        year_from_key(key_col), month_from_key(key_col), F.col(key_col) % 100
    )


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for the given ``month_index``."""
    return F.make_date(
        F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)
    )


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= DAY_NAMES.index("Saturday")


def format_year(date_col: Column | str) -> Column:
    """Format the year as a four-digit string."""
    return F.date_format(date_col, "yyyy")


def format_month(date_col: Column | str) -> Column:
    """Format the month as a two-digit string."""
    return F.date_format(date_col, "MM")
