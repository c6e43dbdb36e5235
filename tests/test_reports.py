"""Reports over a small hand-built ledger with known answers."""

from __future__ import annotations

from conftest import D, d, frame, ledger_row

from kakeibo.operators import reports as R


def as_dict(rows, key):
    return {r[key]: r for r in rows}


def test_dashboard_summary(small_ledger):
    out = as_dict(R.dashboard_summary(small_ledger, "2025-07").collect(), "view")
    assert (out["total"].now_jpy, out["total"].prev_jpy) == (D("10900.0000"), D("1000.0000"))
    assert (out["corporate"].now_jpy, out["corporate"].prev_jpy) == (D(11000), D(1000))
    assert (out["personal"].now_jpy, out["personal"].prev_jpy) == (D(-100), D(0))
    assert (out["unassigned"].now_jpy, out["unassigned"].prev_jpy) == (D(0), D(0))


def test_dashboard_summary_empty_month_is_zero(small_ledger):
    out = R.dashboard_summary(small_ledger, "2030-01").collect()
    assert len(out) == 4 and all(r.now_jpy == 0 and r.prev_jpy == 0 for r in out)


def test_monthly_series_zero_fills_and_orders(small_ledger):
    rows = R.monthly_series(small_ledger, 2025).collect()
    assert [r.month for r in rows] == [f"2025-{m:02d}" for m in range(1, 13)]
    got = {r.month: r.total_jpy for r in rows}
    assert got["2025-06"] == 1000 and got["2025-07"] == 10900 and got["2025-08"] == 7 and got["2025-01"] == 0


def test_all_months_matches_single_month(small_ledger):
    rows = R.dashboard_summary_all_months(small_ledger).collect()
    months = sorted({r.month for r in rows})
    assert months == ["2025-06", "2025-07", "2025-08"]
    july = {r.view: (r.now_jpy, r.prev_jpy) for r in rows if r.month == "2025-07"}
    single = {r.view: (r.now_jpy, r.prev_jpy) for r in R.dashboard_summary(small_ledger, "2025-07").collect()}
    assert july == single


def test_monthly_series_all_years(small_ledger):
    rows = R.monthly_series_all_years(small_ledger).collect()
    assert len(rows) == 36
    got = {(r.view, r.month): r.total_jpy for r in rows}
    assert got[("total", "2025-07")] == 10900 and got[("personal", "2025-07")] == -100


def test_account_totals(small_ledger):
    rows = R.account_totals(small_ledger, "2025-07").collect()
    assert [(r.account_name, r.segment, r.total_jpy, r.cnt, r.last_date) for r in rows] == [
        ("A", "corporate", D(11000), 3, d("2025-07-31")),
        ("B", "personal", D(2200), 4, d("2025-07-31")),
    ]


def test_account_segment_ties_follow_segment_order(spark):
    rows = [ledger_row(1, "2025-07-01", "X", "IN", 1, "personal"),
            ledger_row(2, "2025-07-02", "X", "IN", 1, "corporate_invest"),
            ledger_row(3, "2025-07-03", "Y", "IN", 1, "personal_invest"),
            ledger_row(4, "2025-07-03", "Y", "IN", 1, "corporate_invest")]
    got = {r.account_name: r.segment for r in R.account_totals(frame(spark, "ledger", rows), "2025-07").collect()}
    assert got == {"X": "personal", "Y": "corporate_invest"}


def test_account_totals_in_usd(spark, small_ledger):
    fx = frame(spark, "fx_rates", [dict(currency="USD", month_start=d("2025-07-01"), rate_month_avg=D(100),
                                        rate_ttm=D(100), source="monthly_mean")])
    got = {r.account_name: r.total_display for r in R.account_totals_in_usd(small_ledger, fx, "2025-07").collect()}
    assert got == {"A": 110.0, "B": 22.0}
    no_rate = frame(spark, "fx_rates", [])
    got = {r.account_name: r.total_display for r in R.account_totals_in_usd(small_ledger, no_rate, "2025-07").collect()}
    assert got == {"A": 11000.0, "B": 2200.0}


def test_period_summary_counts_balances_only_this_month(small_ledger):
    (r,) = R.period_summary(small_ledger, "2025-07").collect()
    assert (r.in_jpy, r.out_jpy, r.total_jpy, r.prev_total_jpy, r.mom_diff_jpy) == (
        D(26350), D(4100), D(22250), D(1000), D(21250))


def test_flow_breakdown(small_ledger):
    (r,) = R.flow_breakdown(small_ledger, "2025-07").collect()
    assert (r.in_jpy, r.out_jpy, r.cf_jpy, r.total_jpy) == (D(26350), D(4100), D(60), D(30510))


def test_list_entries_order(small_ledger):
    rows = R.list_entries(small_ledger, "2025-07").collect()
    assert [r.id for r in rows] == [3, 5, 6, 9, 10, 11, 4, 8]
    assert rows[0].asDict().keys() >= {"date", "account", "type"}


def test_gross_totals(small_ledger):
    got = {r.month: (r.gross_jpy, r.prev_gross_jpy) for r in R.gross_totals(small_ledger, 2025).collect()}
    assert got["2025-06"] == (D(1500), D(0))
    assert got["2025-07"] == (D(31210), D(1500))
    assert got["2025-08"] == (D(7), D(31210))


def test_account_month_flows_and_exposure(small_ledger):
    flows = {(r.account_name, r.month): (r.total_jpy, r.cnt) for r in R.account_month_flows(small_ledger).collect()}
    assert flows[("A", "2025-07")] == (D(11000), 3)
    assert ("C", "2025-07") not in flows
    expo = {(r.month, r.currency): (r.net_jpy, r.rows) for r in R.currency_exposure_by_month(small_ledger).collect()}
    # July: IN 15000 + 2000 + 300 + 50, OUT 4000 + 700 + 100, CF rows count zero.
    assert expo[("2025-07", "JPY")] == (D(12550), 9)


def test_transfer_prefix_must_start_the_text(spark):
    rows = [ledger_row(1, "2025-07-01", "A", "IN", 5, "corporate", category2=" 資金移動"),
            ledger_row(2, "2025-07-01", "A", "IN", 7, "corporate", category2="資金移動")]
    got = {r.view: r.now_jpy for r in R.dashboard_summary(frame(spark, "ledger", rows), "2025-07").collect()}
    assert got["total"] == 5


def test_dashboard_options(spark, small_ledger):
    got = {r.view: r.now_jpy for r in R.dashboard_summary(small_ledger, "2025-07", keep_null_memo=True).collect()}
    assert got["personal"] == D(1900)  # row 5 (NULL memo, IN 2000) now counts
    got = {r.view: r.now_jpy for r in R.dashboard_summary(small_ledger, "2025-07", include_unassigned=True).collect()}
    assert (got["total"], got["unassigned"]) == (D(10950), D(50))  # row 9 has no segment


def test_period_summary_symmetric_counts_last_months_balance(small_ledger):
    (r,) = R.period_summary(small_ledger, "2025-07", symmetric=True).collect()
    assert r.prev_total_jpy == D(1500)


def test_display_currency(spark, small_ledger):
    fx = frame(spark, "fx_rates", [dict(currency="USD", month_start=d("2025-07-01"), rate_month_avg=D(0),
                                        rate_ttm=D(0), source="x")])
    totals = R.account_totals(small_ledger, "2025-07")
    assert {r.total_display for r in R.in_display_currency(totals, fx, "2025-07", "USD").collect()} == {11000.0, 2200.0}
    assert {r.total_display for r in R.in_display_currency(totals, fx, "2025-07", "EUR").collect()} == {11000.0, 2200.0}
