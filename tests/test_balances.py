"""Month-end balances, currency positions and entries booked twice, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, localcontext

from conftest import D, d, frame, ledger_row
from pyspark.sql import functions as F

from kakeibo.functions.ledger import exact_value
from kakeibo.operators import balances as B
from kakeibo.operators import rates as R
from kakeibo.plans import rates as plans


def balance(i, date, account, jpy, **kw):
    return ledger_row(i, date, account, "CF_IN", jpy, "corporate", category2="月末残高", **kw)


def test_gaps_between_recorded_balances(spark):
    ledger = frame(spark, "ledger", [
        balance(1, "2025-05-31", "A", 60), balance(2, "2025-05-30", "A", 40), ledger_row(3, "2025-05-02", "A", "IN", 999, None),
        ledger_row(4, "2025-06-10", "A", "IN", 30, None), ledger_row(5, "2025-07-10", "A", "IN", 25, None, category2="資金移動"),
        ledger_row(6, "2025-07-11", "A", "OUT", 15, None, memo=None), ledger_row(7, "2025-07-12", "A", "IN", 500, None, memo="削除済み"),
        balance(8, "2025-07-31", "A", 150), balance(9, "2025-07-31", None, 5), dict(id=10, account_name="A", jpy_amount=D(1))])
    got = {(r.account_name, r.month): tuple(r)[2:] for r in B.reconcile_month_end_balances(ledger).collect()}
    assert got == {("A", "2025-05"): (D(100), None, None, None, None), (None, "2025-07"): (D(5), None, None, None, None),
                   ("A", "2025-07"): (D(150), "2025-05", D(100), D(40), D(10))}


def test_balances_follow_flows_until_the_next_record(spark):
    ledger = frame(spark, "ledger", [
        ledger_row(1, "2025-05-02", "A", "IN", 30, None), balance(2, "2025-06-30", "A", 100), ledger_row(3, "2025-06-01", "A", "IN", 5, None),
        ledger_row(4, "2025-08-01", "A", "OUT", 20, None), ledger_row(5, "2025-08-01", None, "CF_OUT", 7, None)])
    got = [tuple(r) for r in B.account_balances_by_month(ledger).orderBy("account_name", "month").collect()]
    assert got == [(None, "2025-08", D(0), False, D(0)), ("A", "2025-05", D(30), False, D(30)), ("A", "2025-06", D(5), True, D(100)),
                   ("A", "2025-07", D(0), False, D(100)), ("A", "2025-08", D(-20), False, D(80))]
    assert not B.account_balances_by_month(ledger.limit(0)).count()


def test_positions_and_their_gain(spark):
    fx = frame(spark, "fx_rates", [dict(currency="USD", month_start=d(m), rate_month_avg=D(r)) for m, r in (("2025-05-01", 150), ("2025-07-01", 160))])
    ledger = frame(spark, "ledger", [
        ledger_row(1, "2025-05-02", "A", "IN", 1400, None, currency="USD", amount=10),
        ledger_row(2, "2025-07-02", "B", "OUT", 600, None, currency="USD", amount=4),
        ledger_row(3, "2025-07-03", "B", "CF_IN", 600, None, currency="USD", amount=4)])
    got = [tuple(r) for r in B.currency_positions_by_month(ledger, fx, frame(spark, "crypto_rates", [])).orderBy("month").collect()]
    assert got == [("USD", "2025-05", D(10), D(1400), D(150), D(1500), D(100)), ("USD", "2025-06", D(10), D(1400), None, None, None),
                   ("USD", "2025-07", D(6), D(800), D(160), D(960), D(160))]


def test_exact_values_of_large_holdings(spark):
    cases = [("1234567890123456789.12345678", "98765.43210987"), ("-0.00000500", "10"), ("0.00000500", "10"), ("-3", "0.33333333")]
    df = spark.createDataFrame([(D(q), D(r)) for q, r in cases], "q decimal(30,8), r decimal(20,8)")
    got = [r[0] for r in df.select(exact_value(F.col("q"), F.col("r"))).collect()]
    with localcontext(prec=60):
        assert got == [(D(q) * D(r)).quantize(D("1e-4"), ROUND_HALF_UP) for q, r in cases]


def test_nearest_import_of_a_manual_entry(spark):
    def row(i, date, source="csv", **kw):
        return ledger_row(i, date, "A", "IN", 5, None, **{"source": source, **kw})

    ledger = frame(spark, "ledger", [
        row(1, "2025-07-10", "manual"), row(2, "2025-07-12"), row(3, "2025-07-08"), row(4, "2025-07-08"), row(5, "2025-07-14"),
        row(6, "2025-07-10", amount=6), row(7, "2025-07-16", "manual"), row(8, "2025-07-20", "manual"),
        row(9, "2025-07-10", "manual", account_name=None), row(10, "2025-07-10", account_name=None)])
    assert sorted(map(tuple, B.match_manual_to_imported(ledger).collect())) == [(1, 2, 2, 3), (7, 5, -2, 1)]


def test_matching_repeats_no_imported_rows(spark):
    days = [dt.date(1969, 12, 20) + dt.timedelta(i) for i in range(30)]
    row = lambda i, day, source: dict(ledger_row(i, str(day), "A", "OUT", 5, None), source=source)
    ledger = frame(spark, "ledger", [row(i, x, "manual") for i, x in enumerate(days)] + [row(100 + i, x, "csv") for i, x in enumerate(days) if i % 5 == 0])
    found = B.match_manual_to_imported(ledger)
    near = {i: [j for j in range(0, 30, 5) if abs(i - j) <= 3] for i in range(30)}
    best = {i: min(js, key=lambda j: (abs(i - j), j)) for i, js in near.items() if js}
    assert sorted(map(tuple, found.collect())) == [(i, 100 + j, j - i, len(near[i])) for i, j in best.items()]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    expanded = [part.split("Filter", 1)[1].splitlines()[0] for part in plan.split("Generate explode")[1:]]
    assert expanded and all("= manual" in rows for rows in expanded)


def test_rates_of_all_currencies(spark, scratch):
    rows = [("USD", "2025-01-01", 150), ("usd", "2025-01-01", 151), ("Eur", "2025-12-01", 160), ("GBP", "2024-12-01", 1)]
    fx = frame(spark, "fx_rates", [dict(currency=c, month_start=d(m), rate_month_avg=D(r)) for c, m, r in rows])
    got = {(r.month, r.currency): r.rate for r in R.rates_of_year(fx, 2025).collect()}
    assert len(got) == 24 and {k: v for k, v in got.items() if v is not None} == {("2025-01", "USD"): D(151), ("2025-12", "EUR"): D(160)}
    fx.write.parquet(f"{scratch}/fx_rates.parquet")
    assert plans.run_rate_matrix(spark, scratch, scratch) == ["EUR", "USD"]
    assert spark.read.parquet(f"{scratch}/rate_matrix").count() == 12
