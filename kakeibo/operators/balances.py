"""Holdings and balances followed month by month.

The ledger is first reduced to one row per key and month, combined map-side,
so a busy account or currency never lies in one task.  The windows after that
see at most one row per calendar month of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.functions.dates import month_label, month_start
from kakeibo.functions.ledger import (
    AMOUNT_SUM_TYPE,
    DELETED_MARK,
    SUM_TYPE,
    exact_value,
    is_month_end_balance,
    signed,
    signed_jpy,
    sum_or_zero,
)
from kakeibo.operators.pricing import RATE_TYPE, table_rate, with_rate_lookups
from kakeibo.session import materialize


def _every_month(monthly: DataFrame, key: str) -> DataFrame:
    """``monthly`` (one row per ``key`` and month ``m``) with the months missing up to the table's latest one."""
    last = monthly.agg(F.max("m")).scalar()
    spans = monthly.groupBy(key).agg(F.min("m").alias("_first"))
    grid = spans.select(key, F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    given = monthly.withColumnRenamed(key, "_key").withColumnRenamed("m", "_m")
    return grid.join(given, F.col(key).eqNullSafe(F.col("_key")) & (F.col("m") == F.col("_m")), "left").drop("_key", "_m")


def _so_far(key: str) -> Window:
    return Window.partitionBy(key).orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def currency_positions_by_month(ledger: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Every currency's holding at each month's end: quantity, cost, value at the month's table rate, and gain in yen.

    A currency's months run from its first trade to the ledger's latest trade
    month.  Value and gain are NULL in months without a table rate; rates are
    not carried over.
    """
    monthly = materialize(
        ledger.where(F.col("trade_date").isNotNull()).groupBy("currency", month_start(F.col("trade_date")).alias("m"))
        .agg(sum_or_zero(signed(F.col("amount")), AMOUNT_SUM_TYPE).alias("quantity"), sum_or_zero(signed_jpy()).alias("cost")))
    held = _every_month(monthly, "currency").select(
        "currency", "m",
        sum_or_zero_over("quantity", _so_far("currency"), AMOUNT_SUM_TYPE).alias("quantity"),
        sum_or_zero_over("cost", _so_far("currency"), SUM_TYPE).alias("cost_jpy"))
    priced = with_rate_lookups(held, F.col("currency"), F.col("m"), fx_rates, crypto_rates).withColumn(
        "rate", table_rate(F.col("currency")).try_cast(RATE_TYPE))
    value = exact_value(F.col("quantity"), F.col("rate"))
    return priced.select("currency", month_label(F.col("m")).alias("month"), "quantity", "cost_jpy", "rate", value.alias("value_jpy"),
                         (value - F.col("cost_jpy")).cast("decimal(38,4)").alias("gain_jpy"))


def sum_or_zero_over(name: str, window: Window, dtype: str) -> Column:
    """Running sum of a column, 0 where it has no value yet."""
    return F.coalesce(F.sum(name).over(window), F.lit(0)).cast(dtype)


def _account_months(ledger: DataFrame) -> DataFrame:
    """One row per account and month ``m``: ``flow_jpy`` (IN minus OUT) and ``balance``, the recorded one or NULL.

    Deleted rows and rows without a date don't count.
    """
    deleted = F.coalesce(F.col("memo").contains(DELETED_MARK), F.lit(False))
    recorded = (F.col("flow_type") == "CF_IN") & is_month_end_balance()
    return ledger.where(F.col("trade_date").isNotNull() & ~deleted).groupBy(
        "account_name", month_start(F.col("trade_date")).alias("m")
    ).agg(
        sum_or_zero(signed_jpy()).alias("flow_jpy"),
        F.sum(F.when(recorded, F.coalesce("jpy_amount", F.lit(0)))).cast(SUM_TYPE).alias("balance"),
    )


def reconcile_month_end_balances(ledger: DataFrame) -> DataFrame:
    """Each recorded month-end balance beside the balance before it and the flows booked since.

    ``gap_jpy`` is what the flows do not explain.  An account's first balance
    has nothing to compare with, so its other columns are NULL.
    """
    flows = _account_months(ledger).withColumn("_total", F.sum("flow_jpy").over(_so_far("account_name")))
    one_before = Window.partitionBy("account_name").orderBy("m")
    balances = flows.where(F.col("balance").isNotNull()).select(
        "account_name", "m", "balance", "_total",
        *[F.lag(c).over(one_before).alias(f"_before_{c}") for c in ("m", "balance", "_total")])
    flow = F.col("_total") - F.col("_before__total")
    return balances.select(
        "account_name", month_label(F.col("m")).alias("month"), F.col("balance").alias("balance_jpy"),
        month_label(F.col("_before_m")).alias("prev_month"), F.col("_before_balance").alias("prev_balance_jpy"),
        flow.cast(SUM_TYPE).alias("flow_jpy"), (F.col("balance") - F.col("_before_balance") - flow).cast(SUM_TYPE).alias("gap_jpy"))


def account_balances_by_month(ledger: DataFrame) -> DataFrame:
    """What every account held at each month's end: the recorded balance, or the month before plus the month's flows."""
    months = _every_month(materialize(_account_months(ledger)), "account_name").withColumn("flow_jpy", F.coalesce("flow_jpy", F.lit(0)))
    total = F.sum("flow_jpy").over(_so_far("account_name"))
    # What a recorded balance adds to the sum of all flows stays true until the next one.
    offset = F.last(F.when(F.col("balance").isNotNull(), F.col("balance") - F.col("_total")), ignorenulls=True)
    followed = months.withColumn("_total", total).withColumn("_offset", offset.over(_so_far("account_name")))
    return followed.select(
        "account_name", month_label(F.col("m")).alias("month"), F.col("flow_jpy").cast(SUM_TYPE).alias("flow_jpy"),
        F.col("balance").isNotNull().alias("recorded"),
        (F.col("_total") + F.coalesce("_offset", F.lit(0))).cast(SUM_TYPE).alias("balance_jpy"))


#: Days by which a manual entry and its import may lie apart.
MATCH_DAYS = 3
MATCH_KEY = ["account_name", "flow_type", "currency", "amount"]


def match_manual_to_imported(ledger: DataFrame, days: int = MATCH_DAYS) -> DataFrame:
    """Manual rows that an import probably booked again: the nearest imported row and the number of all candidates.

    Candidates agree in account, flow, currency and amount and lie at most
    ``days`` apart.  Both sides are first reduced to one row per day, imported
    rows with a count and a smallest id, so equal rows of a busy account are
    never paired one by one.  They meet in spans of ``2 * days + 1`` calendar
    days: an imported day lies in one span, the days around a manual one in two
    at most, so little is repeated to find the neighbours.
    """
    span = lambda day: F.floor(F.unix_date(day) / (2 * days + 1))
    dated = ledger.select("id", "source", "trade_date", *MATCH_KEY).where(F.col("trade_date").isNotNull())
    manual = dated.where("source = 'manual'")
    imported = dated.where("source = 'csv'").groupBy(*MATCH_KEY, F.col("trade_date").alias("csv_date")).agg(
        F.min("id").alias("csv_id"), F.count(F.lit(1)).alias("n")).withColumn("span", span(F.col("csv_date")))
    first, last = (span(F.date_add("trade_date", at)) for at in (-days, days))
    asked = manual.select(*MATCH_KEY, "trade_date").distinct().withColumn("span", F.explode(F.sequence(first, last)))
    apart = F.date_diff("csv_date", "trade_date")
    met = asked.join(imported, [*MATCH_KEY, "span"]).withColumn("days", apart).where(F.abs("days") <= days)
    nearest = F.min_by(F.struct("csv_id", "days"), F.struct(F.abs("days"), "csv_id"))
    found = met.groupBy(*MATCH_KEY, "trade_date").agg(nearest.alias("best"), F.sum("n").alias("candidates"))
    return manual.join(found, [*MATCH_KEY, "trade_date"]).select(
        F.col("id").alias("manual_id"), "best.csv_id", "best.days", "candidates")
