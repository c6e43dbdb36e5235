"""Month arithmetic and trade-date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A staged date after '/' became '-': 4-digit year, 1-2 digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A manual entry's date must be exactly YYYY-MM-DD.
STRICT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of ``YYYY-MM`` and of the month after it."""
    start = dt.date.fromisoformat(f"{month}-01")
    return start, add_months(start, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    k = d.year * 12 + d.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def month_start(c: Column) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(c, "month")


def month_label(c: Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(c, "yyyy-MM")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def before_last_day_midnight_utc(ts: Column) -> Column:
    """True when ``ts`` is at or before 00:00 UTC of the last day of its UTC month."""
    return F.unix_micros(ts) <= F.unix_date(F.last_day(utc_day(ts))).cast("bigint") * 86_400_000_000


def utc_instant(moment: dt.datetime) -> Column:
    """A timestamp literal for ``moment``; a naive datetime is read as UTC, not as the session zone."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(aware.timestamp()))


def dashed(c: Column) -> Column:
    """Date text with '/' replaced by '-'."""
    return F.replace(c, F.lit("/"), F.lit("-"))


def has_date_shape(c: Column) -> Column:
    """True when the text, after '/' to '-', looks like Y-M-D; NULL input is False."""
    return F.coalesce(dashed(c).rlike(DATE_SHAPE), F.lit(False))


def parse_trade_date(c: Column) -> Column:
    """Date of Y-M-D text (slashes allowed); NULL for other shapes or impossible days."""
    d = dashed(c)
    return F.when(d.rlike(DATE_SHAPE), F.try_to_date(d, "yyyy-M-d"))
