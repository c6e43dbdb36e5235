"""Net-flow reports over the ledger.

Each report is one pruned scan followed by conditional sums, so the whole
ledger is read once per report however many views or months it returns.
Aggregations run partial-then-final, which keeps hot accounts and busy
months cheap: only per-task partial sums cross the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.codes import segment_rank
from kakeibo.functions.dates import add_months, month_bounds, month_label, month_start
from kakeibo.functions.ledger import (
    AMOUNT_SUM_TYPE,
    SUM_TYPE,
    in_view,
    is_month_end_balance,
    is_transfer,
    memo_kept,
    signed,
    signed_jpy,
    sum_or_zero,
)
from kakeibo.operators.filters import dashboard_rows, detail_rows, in_dates
from kakeibo.session import materialize

DASHBOARD_VIEWS = ["total", "corporate", "personal"]


def _rows(*structs: Column) -> Column:
    """Turn a one-row aggregate into several rows (one per struct)."""
    return F.inline(F.array(*structs))


def _month_spine(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def _dashboard_views(now: dict[str, Column], prev: dict[str, Column]) -> Column:
    """The four dashboard rows; unassigned is total minus corporate minus personal."""
    def unassigned(v):
        return (v["total"] - v["corporate"] - v["personal"]).cast(SUM_TYPE)

    structs = [
        F.struct(F.lit(v).alias("view"), now[v].cast(SUM_TYPE).alias("now_jpy"), prev[v].cast(SUM_TYPE).alias("prev_jpy"))
        for v in DASHBOARD_VIEWS
    ]
    structs.append(F.struct(F.lit("unassigned").alias("view"), unassigned(now).alias("now_jpy"),
                            unassigned(prev).alias("prev_jpy")))
    return _rows(*structs)


def dashboard_summary(ledger: DataFrame, month: str, keep_null_memo: bool = False,
                      include_unassigned: bool = False) -> DataFrame:
    """Net yen flow of ``month`` and the month before, per ownership view.

    Rows: total, corporate, personal and unassigned.  Transfers and rows whose
    memo is NULL or marked deleted are left out, as on the dashboard.  As the
    total only holds the four segments, unassigned is 0; ``include_unassigned``
    counts rows without a segment in the total, so unassigned shows them.
    ``keep_null_memo`` keeps rows whose memo is NULL.
    """
    start, end = month_bounds(month)
    prev_start = add_months(start, -1)
    rows = dashboard_rows(ledger, prev_start, end, "total", keep_null_memo, any_segment=include_unassigned)
    is_now = F.col("trade_date") >= F.lit(start)
    sums = []
    for v in DASHBOARD_VIEWS:
        member = F.lit(True) if (v == "total" and include_unassigned) else in_view(v)
        sums.append(sum_or_zero(F.when(is_now & member, signed_jpy())).alias(f"now_{v}"))
        sums.append(sum_or_zero(F.when(~is_now & member, signed_jpy())).alias(f"prev_{v}"))
    agg = rows.agg(*sums)
    return agg.select(_dashboard_views({v: F.col(f"now_{v}") for v in DASHBOARD_VIEWS},
                                       {v: F.col(f"prev_{v}") for v in DASHBOARD_VIEWS}))


def _view_flows_by_month(ledger: DataFrame, views=DASHBOARD_VIEWS, dashboard_filter: bool = True) -> DataFrame:
    """One row per trade month present in the ledger with each view's net flow.

    Every dated row is grouped (so the month range covers the whole ledger);
    the dashboard filters act inside the sums.  The few rows are saved, as the
    reports read them several times and the ledger only once.
    """
    keep = ~is_transfer() & memo_kept() if dashboard_filter else F.lit(True)
    return materialize(
        ledger.where(F.col("trade_date").isNotNull())
        .groupBy(month_start(F.col("trade_date")).alias("m"))
        .agg(*[sum_or_zero(F.when(keep & in_view(v), signed_jpy())).alias(v) for v in views])
    )


def dashboard_summary_all_months(ledger: DataFrame) -> DataFrame:
    """dashboard_summary for every month from the ledger's first to its last trade month."""
    flows = _view_flows_by_month(ledger)
    spine = flows.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        _month_spine(F.col("lo"), F.col("hi")).alias("m"))
    prev = flows.select(F.add_months("m", 1).alias("m"), *[F.col(v).alias(f"p_{v}") for v in DASHBOARD_VIEWS])
    joined = spine.join(flows, "m", "left").join(prev, "m", "left")
    now = {v: F.coalesce(F.col(v), F.lit(0)) for v in DASHBOARD_VIEWS}
    before = {v: F.coalesce(F.col(f"p_{v}"), F.lit(0)) for v in DASHBOARD_VIEWS}
    return joined.select(month_label(F.col("m")).alias("month"), _dashboard_views(now, before))


def net_flows_by_month(ledger: DataFrame) -> DataFrame:
    """The dashboard's net flow per month and view, from the first to the last trade month, 0 where nothing moved."""
    months = dashboard_summary_all_months(ledger).where("view <> 'unassigned'")
    return months.select("month", "view", F.col("now_jpy").cast("double").alias("total_jpy"))


def monthly_series(ledger: DataFrame, year: int, view: str = "total") -> DataFrame:
    """Net yen flow of each month of ``year`` for one view, zero-filled, ascending."""
    start = dt.date(year, 1, 1)
    rows = dashboard_rows(ledger, start, dt.date(year + 1, 1, 1), view)
    months = [add_months(start, i) for i in range(12)]
    m = month_start(F.col("trade_date"))
    agg = rows.agg(*[sum_or_zero(F.when(m == F.lit(d), signed_jpy())).alias(f"m{i}") for i, d in enumerate(months)])
    return agg.select(_rows(*[
        F.struct(F.lit(d.strftime("%Y-%m")).alias("month"), F.col(f"m{i}").alias("total_jpy"))
        for i, d in enumerate(months)
    ])).orderBy("month")


def monthly_series_all_years(ledger: DataFrame) -> DataFrame:
    """monthly_series for every year of the ledger and the views total, corporate, personal."""
    flows = _view_flows_by_month(ledger)
    spine = flows.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        _month_spine(F.trunc("lo", "year"), F.add_months(F.trunc("hi", "year"), 11)).alias("m"))
    joined = spine.join(flows, "m", "left")
    return joined.select(
        F.year("m").alias("year"),
        _rows(*[
            F.struct(F.lit(v).alias("view"), month_label(F.col("m")).alias("month"),
                     F.coalesce(F.col(v), F.lit(0)).cast(SUM_TYPE).alias("total_jpy"))
            for v in DASHBOARD_VIEWS
        ]),
    )


def account_totals(ledger: DataFrame, month: str, view: str = "total") -> DataFrame:
    """Per account: the month's net flow, most frequent segment, row count and last date.

    Deleted or NULL memos are kept; transfers are not.  The segment tie-break
    order is corporate, personal, corporate_invest, personal_invest.  The
    first aggregation is per (account, segment), so even an account holding a
    large share of the ledger is combined map-side before the shuffle.
    """
    start, end = month_bounds(month)
    rows = ledger.where(in_dates(start, end) & in_view(view) & ~is_transfer())
    per_segment = rows.groupBy("account_name", "segment").agg(
        F.sum(signed_jpy()).alias("s"), F.count(F.lit(1)).alias("c"), F.max("trade_date").alias("d")
    )
    return (
        per_segment.groupBy("account_name")
        .agg(
            F.max_by("segment", F.struct(F.col("c"), -segment_rank(F.col("segment")))).alias("segment"),
            sum_or_zero(F.col("s")).alias("total_jpy"),
            F.sum("c").cast("bigint").alias("cnt"),
            F.max("d").alias("last_date"),
        )
        .orderBy(F.col("total_jpy").desc(), F.col("account_name").asc_nulls_last())
    )


def account_totals_from_sums(sums: DataFrame) -> DataFrame:
    """``account_totals`` of every month and account, from the sums kept beside a ledger's months."""
    whole = sums.groupBy("account_name", "month_start", "segment").agg(
        F.sum("total_jpy").alias("s"), F.sum("cnt").alias("c"), F.max("last_date").alias("d"))
    return whole.groupBy("account_name", month_label(F.col("month_start")).alias("month")).agg(
        F.max_by("segment", F.struct(F.col("c"), -segment_rank(F.col("segment")))).alias("segment"),
        F.sum("s").cast(SUM_TYPE).alias("total_jpy"), F.sum("c").cast("bigint").alias("cnt"), F.max("d").alias("last_date"))


def dashboard_flows_from_sums(sums: DataFrame) -> DataFrame:
    """The dashboard's net flow per month and view, from the sums kept beside a ledger's months."""
    flows = [sum_or_zero(F.when(in_view(v), F.col("dashboard_jpy"))).alias(v) for v in DASHBOARD_VIEWS]
    return sums.groupBy(month_label(F.col("month_start")).alias("month")).agg(*flows).unpivot(
        "month", DASHBOARD_VIEWS, "view", "total_jpy")


def in_display_currency(totals: DataFrame, fx_rates: DataFrame, month: str, currency: str = "USD",
                        column: str = "total_jpy") -> DataFrame:
    """``totals`` plus ``total_display``: ``column`` in the display currency at the month's rate.

    Only USD converts (a missing or zero rate counts as 1); any other display
    currency keeps the yen amount.
    """
    start, _ = month_bounds(month)
    if currency != "USD":
        return totals.withColumn("total_display", F.col(column).cast("double"))
    usd = fx_rates.where((F.col("currency") == "USD") & (F.col("month_start") == F.lit(start))).select(
        F.col("month_start").alias("_m"), F.col("rate_month_avg").alias("_usd")
    )
    divisor = F.coalesce(F.when(F.col("_usd") != 0, F.col("_usd")), F.lit(1)).cast("double")
    return (
        totals.withColumn("_m", F.lit(start)).join(usd, "_m", "left")
        .withColumn("total_display", F.col(column).cast("double") / divisor)
        .drop("_m", "_usd")
    )


def account_totals_in_usd(ledger: DataFrame, fx_rates: DataFrame, month: str, view: str = "total") -> DataFrame:
    """account_totals plus ``total_display``: the total in US dollars at the month's USD rate."""
    return in_display_currency(account_totals(ledger, month, view), fx_rates, month, "USD").orderBy(
        F.col("total_jpy").desc(), F.col("account_name").asc_nulls_last())


def account_month_flows(ledger: DataFrame) -> DataFrame:
    """Net yen flow and row count per account and trade month, whole ledger, total view."""
    rows = ledger.where(F.col("trade_date").isNotNull() & in_view("total") & ~is_transfer())
    return rows.groupBy("account_name", month_label(F.col("trade_date")).alias("month")).agg(
        sum_or_zero(signed_jpy()).alias("total_jpy"), F.count(F.lit(1)).alias("cnt")
    )


def _in_jpy(with_balances: bool) -> Column:
    flow = F.col("flow_type")
    cond = flow == "IN"
    if with_balances:
        cond = cond | ((flow == "CF_IN") & is_month_end_balance())
    return F.when(cond, F.col("jpy_amount"))


def period_summary(
    ledger: DataFrame, month: str, segment: str = "total", currency: str = "ALL", exclude_transfer: bool = True,
    symmetric: bool = False,
) -> DataFrame:
    """Inflow, outflow, net and change from the previous month.

    This month's inflow includes CF_IN month-end balances; the previous
    month's net does not, unless ``symmetric``.
    """
    start, end = month_bounds(month)
    rows = detail_rows(ledger, add_months(start, -1), end, segment, currency, exclude_transfer)
    now = F.col("trade_date") >= F.lit(start)
    out = F.when(F.col("flow_type") == "OUT", F.col("jpy_amount"))
    agg = rows.agg(
        sum_or_zero(F.when(now, _in_jpy(True))).alias("in_jpy"),
        sum_or_zero(F.when(now, out)).alias("out_jpy"),
        sum_or_zero(F.when(~now, _in_jpy(symmetric))).alias("prev_in"),
        sum_or_zero(F.when(~now, out)).alias("prev_out"),
    )
    total = (F.col("in_jpy") - F.col("out_jpy")).cast(SUM_TYPE)
    prev_total = (F.col("prev_in") - F.col("prev_out")).cast(SUM_TYPE)
    return agg.select(
        "in_jpy", "out_jpy", total.alias("total_jpy"), prev_total.alias("prev_total_jpy"),
        (total - prev_total).cast(SUM_TYPE).alias("mom_diff_jpy"),
    )


def flow_breakdown(
    ledger: DataFrame, month: str, segment: str = "total", currency: str = "ALL", exclude_transfer: bool = True
) -> DataFrame:
    """Inflow, outflow, unsigned cash-flow total (month-end balances excluded) and gross total."""
    start, end = month_bounds(month)
    rows = detail_rows(ledger, start, end, segment, currency, exclude_transfer)
    flow = F.col("flow_type")
    cash = F.when(flow.isin("CF_IN", "CF_OUT") & ~is_month_end_balance(), F.col("jpy_amount"))
    return rows.agg(
        sum_or_zero(_in_jpy(True)).alias("in_jpy"),
        sum_or_zero(F.when(flow == "OUT", F.col("jpy_amount"))).alias("out_jpy"),
        sum_or_zero(cash).alias("cf_jpy"),
        sum_or_zero(F.col("jpy_amount")).alias("total_jpy"),
    )


def gross_totals(ledger: DataFrame, year: int, segment: str = "total") -> DataFrame:
    """Unsigned monthly totals of ``year`` with the previous month's, zero-filled.

    No transfer or memo filter applies.  Thirteen conditional sums over one
    pruned scan (December of the year before through December).
    """
    first = dt.date(year - 1, 12, 1)
    months = [add_months(first, i) for i in range(13)]
    rows = detail_rows(ledger, first, dt.date(year + 1, 1, 1), segment, "ALL", exclude_transfer=False)
    m = month_start(F.col("trade_date"))
    agg = rows.agg(*[sum_or_zero(F.when(m == F.lit(d), F.col("jpy_amount"))).alias(f"m{i}")
                     for i, d in enumerate(months)])
    return agg.select(_rows(*[
        F.struct(F.lit(months[i].strftime("%Y-%m")).alias("month"), F.col(f"m{i}").alias("gross_jpy"),
                 F.col(f"m{i - 1}").alias("prev_gross_jpy"))
        for i in range(1, 13)
    ])).orderBy("month")


def list_entries(
    ledger: DataFrame, month: str, segment: str = "total", currency: str = "ALL", exclude_transfer: bool = True
) -> DataFrame:
    """One month's ledger rows under the detail filters, ordered by date then id."""
    start, end = month_bounds(month)
    rows = detail_rows(ledger, start, end, segment, currency, exclude_transfer)
    return rows.select(
        "id", F.col("trade_date").alias("date"), F.col("account_name").alias("account"),
        F.col("flow_type").alias("type"), "category_id", "category_name", "category2_name", "amount",
        "currency", "rate", "jpy_amount", "content", "memo", "segment",
    ).orderBy("date", "id")


def currency_exposure_by_month(ledger: DataFrame) -> DataFrame:
    """Per trade month and currency: signed amount in that currency, signed yen, row count."""
    rows = ledger.where(F.col("trade_date").isNotNull())
    return rows.groupBy(month_label(F.col("trade_date")).alias("month"), "currency").agg(
        sum_or_zero(signed(F.col("amount")), AMOUNT_SUM_TYPE).alias("net_amount"),
        sum_or_zero(signed_jpy()).alias("net_jpy"),
        F.count(F.lit(1)).alias("rows"),
    )
