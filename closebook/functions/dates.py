"""Date helpers for close periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or a `yyyy-mm-dd` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    """Accept a timestamp or an ISO string."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A timestamp-without-zone literal (midnight for a date), comparable with the extracts."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_days(c: Column | str, first: dt.date, last: dt.date) -> Column:
    """Timestamp falls on a day from `first` to `last`, both inclusive.

    Written as a half-open range on the raw column, `[first, last + 1 day)`,
    so the filter reaches the Parquet scan and a time of day on the last day
    still counts.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ts_literal(first)) & (col < ts_literal(last + dt.timedelta(days=1)))


def in_stored_days(df: DataFrame, partition: str, first: dt.date, last: dt.date) -> DataFrame:
    """Cut a table stored by `partition` (a date column) to the folders from `first` to `last`; others stay whole."""
    return df.where(F.col(partition).between(F.lit(first), F.lit(last))) if partition in df.columns else df


def add_months(d: dt.date, n: int) -> dt.date:
    """First-of-month arithmetic: the first day `n` months after the month of `d`."""
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def month_end(first_of_month: dt.date) -> dt.date:
    """Last day of the month that starts on `first_of_month`."""
    return add_months(first_of_month, 1) - dt.timedelta(days=1)
