"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def local_to_instant(column: Column | str, zone: str = "UTC") -> Column:
    """Convert a ``timestamp_ntz`` column of local times in ``zone`` to a ``timestamp``."""
    seconds = (F.to_timestamp_ntz(column) - wall_clock(_EPOCH)).cast("decimal(20,6)")
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def instant_to_local(column: str, zone: str) -> Column:
    """Convert a ``timestamp`` column to local time in ``zone``, as a ``timestamp_ntz``."""
    microseconds = F.unix_micros(F.from_utc_timestamp(column, zone))
    return wall_clock(_EPOCH) + microseconds * F.expr("INTERVAL '0.000001' SECOND")


def to_date_key(column: Column | str) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    return F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)


def year_from_key(key: str) -> Column:
    """Extract the year from a yyyyMMdd date key."""
    return F.expr(f"int({key} div 10000)")


def month_from_key(key: str) -> Column:
    """Extract the month from a yyyyMMdd date key as a yyyyMM integer."""
    return F.expr(f"int({key} div 100)")


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd date key to a date."""
    return F.make_date(year_from_key(key), month_from_key(key) % 100, F.col(key) % 100)


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def month_index(column: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(column) * 12 + F.month(column)


def year_month(year: Column, month: Column) -> Column:
    """Format a month label that sorts chronologically, such as ``2023-04``."""
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )
