"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column, is_true

# Source systems use dates on or after this one as sentinels for "still open".
MIN_SENTINEL_DATE = date(3000, 1, 1)


def date_array(dates: Iterable[date]) -> Column:
    """Build a literal date array, which can be exploded to expand rows over a calendar without a join."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def trunc_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, e.g. 31 January to 1 February is one month."""
    return month_index(end) - month_index(start)


def nullify_sentinel_date(date_col: ColumnOrName) -> Column:
    """Replace far-future sentinel dates with null."""
    date_col = as_column(date_col)
    return F.when(date_col < MIN_SENTINEL_DATE, date_col)


def is_in_month_range(
    date_col: ColumnOrName, first_month: ColumnOrName, num_months: int | Column
) -> Column:
    """Check whether ``date_col`` falls in the ``num_months`` calendar months starting at ``first_month``."""
    date_col = as_column(date_col)
    first_month = as_column(first_month)
    return is_true(
        (date_col >= first_month) & (date_col < F.add_months(first_month, num_months))
    )


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is invalid."""
    key, zero = as_column(key), F.lit(0)
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(key.between(10000101, 99991231), midnight.cast("date"))


def seconds_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, truncating each to whole seconds first."""

    def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
        days = F.unix_date(F.to_date(timestamp)).cast("long")
        return (
            (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
        ) * 60 + F.second(timestamp)

    return to_epoch_seconds(end) - to_epoch_seconds(start)
