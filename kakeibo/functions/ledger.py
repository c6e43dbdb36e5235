"""Ledger rules as column expressions: sign, views, transfers, yen rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.codes import SEGMENTS

# Category-2 prefix that marks a transfer between own accounts.
TRANSFER_PREFIX = "資金移動"
# Memo text that marks a deleted entry.
DELETED_MARK = "削除済み"
# Category-2 name of a month-end balance row.
MONTH_END_BALANCE = "月末残高"

VIEWS = {
    "total": SEGMENTS,
    "corporate": ["corporate", "corporate_invest"],
    "personal": ["personal", "personal_invest"],
}

SUM_TYPE = "decimal(30,4)"
AMOUNT_SUM_TYPE = "decimal(30,8)"


def signed(c: Column) -> Column:
    """``c`` with the flow's sign: IN adds, OUT subtracts, other flows count 0."""
    flow = F.col("flow_type")
    return F.when(flow == "IN", c).when(flow == "OUT", -c).otherwise(F.lit(0))


def signed_jpy() -> Column:
    return signed(F.col("jpy_amount"))


def in_view(view: str) -> Column:
    """Row belongs to an ownership view; a NULL segment is in no view."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; expected one of {sorted(VIEWS)}")
    return F.coalesce(F.col("segment").isin(VIEWS[view]), F.lit(False))


def is_transfer() -> Column:
    """category2_name starts with the transfer prefix (exact text; NULL is not)."""
    return F.coalesce(F.col("category2_name").startswith(TRANSFER_PREFIX), F.lit(False))


def memo_kept() -> Column:
    """Memo present and not marked deleted (NULL memos drop out, as the dashboard does)."""
    memo = F.col("memo")
    return memo.isNotNull() & ~memo.contains(DELETED_MARK)


def is_month_end_balance() -> Column:
    return F.coalesce(F.col("category2_name") == MONTH_END_BALANCE, F.lit(False))


def sum_or_zero(c: Column, dtype: str = SUM_TYPE) -> Column:
    """Sum that is 0 over no rows, with a fixed decimal type."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


ACCOUNT_SUMS = "account_name string, segment string, total_jpy decimal(30,4), cnt bigint, last_date date, dashboard_jpy decimal(30,4)"


def account_sums(ledger: DataFrame, month: str) -> DataFrame:
    """Per account, segment and ``month`` column: net flow, rows, last date, and the part that the dashboard counts.

    Transfers and rows without a date or segment are left out.  Sums of parts
    of a ledger add up to those of the whole.
    """
    rows = ledger.where(F.col("trade_date").isNotNull() & in_view("total") & ~is_transfer())
    return rows.groupBy("account_name", "segment", month).agg(
        sum_or_zero(signed_jpy()).alias("total_jpy"), F.count(F.lit(1)).alias("cnt"), F.max("trade_date").alias("last_date"),
        sum_or_zero(F.when(memo_kept(), signed_jpy())).alias("dashboard_jpy"))


def rate_product(a: Column, b: Column) -> Column:
    """a × b of two positive rates with all its 16 decimals, as decimal(28,16); NULL when it does not fit.

    Spark would cut the product of two decimal(20,8) to 13 decimals, so the
    whole part of ``b`` and its decimals are multiplied apart.
    """
    whole = F.floor(b).cast("decimal(12,0)")
    decimals = (b - whole).cast("decimal(8,8)")
    return ((a * whole).try_cast("decimal(20,8)") + a * decimals).try_cast("decimal(28,16)")


def yen(amount: Column, rate: Column) -> Column:
    """round(amount × rate, 4) half up, rounded once, as decimal(20,4); NULL when it does not fit.

    ``rate`` may have 16 decimals.  Both products, with its whole part and
    with its decimals, are exact.  Digits past the eighth decimal are cut, which
    cannot change a half-up rounding to the fourth.
    """
    size, price = F.abs(amount.cast("decimal(20,8)")), F.abs(rate.cast("decimal(28,16)"))
    whole = F.floor(price).cast("decimal(12,0)")
    decimals = (price - whole).cast("decimal(16,16)")
    product = F.round(size * whole + F.floor(size * decimals, F.lit(8)).cast("decimal(22,8)"), 4)
    return F.when((amount < 0) != (rate < 0), -product).otherwise(product).try_cast("decimal(20,4)")


def exact_value(quantity: Column, rate: Column) -> Column:
    """round(quantity × rate, 4), halves away from zero, of a decimal(30,8) and a decimal(20,8), as decimal(38,4).

    Their product has up to 50 digits, so whole parts and decimals are
    multiplied apart.  Digits past the eighth decimal cannot change the rounding.
    """
    size, price = F.abs(quantity), F.abs(rate)
    units, yen_part = F.floor(size).cast("decimal(22,0)"), F.floor(price).cast("decimal(12,0)")
    unit_decimals, yen_decimals = (size - units).cast("decimal(8,8)"), (price - yen_part).cast("decimal(8,8)")
    small = units * yen_decimals + unit_decimals * yen_part + F.floor(unit_decimals * yen_decimals, F.lit(8)).cast("decimal(8,8)")
    product = (units * yen_part + F.round(small, 4)).cast("decimal(38,4)")
    return F.when((quantity < 0) != (rate < 0), -product).otherwise(product).cast("decimal(38,4)")
