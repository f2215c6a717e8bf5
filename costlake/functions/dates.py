"""Date expressions for usage days, months and weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usage_date_to_date(usage_date) -> Column:
    """An eight-digit YYYYMMDD number as a DATE; NULL unless it names a real day."""
    u = _col(usage_date)
    return F.when(u.between(10000000, 99999999),
                  F.try_to_date(u.cast("string"), "yyyyMMdd"))


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp (sessions run in UTC)."""
    return F.to_date(_col(ts))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")
