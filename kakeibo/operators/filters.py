"""Ledger filters shared by the reports.

Every filter is a plain ``where`` on columns, so Catalyst pushes the date
range, segment and currency tests into the Parquet scan.  Date bounds are
Python date literals for that reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.ledger import in_view, is_transfer, memo_kept


def in_dates(start: dt.date, end: dt.date) -> Column:
    """Half-open trade-date range; NULL dates are in no range."""
    d = F.col("trade_date")
    return (d >= F.lit(start)) & (d < F.lit(end))


def segment_filter(segment: str) -> Column:
    """``total`` keeps every row (NULL segment included); otherwise one exact segment."""
    if segment == "total":
        return F.lit(True)
    return F.coalesce(F.col("segment") == segment, F.lit(False))


def currency_filter(currency: str) -> Column:
    if currency == "ALL":
        return F.lit(True)
    return F.coalesce(F.col("currency") == currency, F.lit(False))


def dashboard_rows(ledger: DataFrame, start: dt.date, end: dt.date, view: str = "total",
                   keep_null_memo: bool = False, any_segment: bool = False) -> DataFrame:
    """Rows the dashboard counts: in the view, no transfers, memo present and not deleted.

    ``keep_null_memo`` also counts rows without a memo (the dashboard drops
    them); ``any_segment`` keeps rows whatever their segment, NULL included.
    """
    memo = memo_kept() | F.col("memo").isNull() if keep_null_memo else memo_kept()
    seg = F.lit(True) if any_segment else in_view(view)
    return ledger.where(in_dates(start, end) & seg & ~is_transfer() & memo)


def detail_rows(
    ledger: DataFrame,
    start: dt.date,
    end: dt.date,
    segment: str = "total",
    currency: str = "ALL",
    exclude_transfer: bool = True,
) -> DataFrame:
    """Rows of the detail reports: exact segment or all, one currency or all, memos ignored."""
    cond = in_dates(start, end) & segment_filter(segment) & currency_filter(currency)
    if exclude_transfer:
        cond = cond & ~is_transfer()
    return ledger.where(cond)
