"""Monthly rates, rate-table merges, provider landing and the currency universe."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import D, d, frame

from kakeibo.operators import rates as R
from kakeibo.plans import rates as plans


def quote(day, ccy, value, base="JPY", feed="timeseries", fetched=0):
    return dict(quote_date=d(day), base=base, currency=ccy, value=value, feed=feed,
                fetched_at=dt.datetime(2025, 1, 1) + dt.timedelta(hours=fetched))


def test_monthly_average_methods(spark):
    q = frame(spark, "fx_quotes", [quote("2025-07-01", "USD", 0.01), quote("2025-07-02", "USD", 0.005),
                                   quote("2025-07-02", "USD", 0.5, fetched=-1),  # older fetch of the same day
                                   quote("2025-07-03", "USD", float("nan")), quote("2025-07-04", "USD", 0.0),
                                   quote("2025-07-05", "JPY", 1.0), quote("2025-07-06", "USD", 0.01, feed="convert")])
    (row,) = R.fx_monthly_average(q).collect()
    assert (row.rate, row.days) == (pytest.approx(150.0), 2)
    (old,) = R.fx_monthly_average(q, method="mean_reciprocal").collect()
    assert old.rate == pytest.approx(133.33333333)


def test_fallback_never_mixes_feeds(spark):
    q = frame(spark, "fx_quotes", [quote("2025-07-01", "EUR", 0.01, feed="historical"),
                                   quote("2025-07-02", "EUR", 0.02, feed="convert"),
                                   quote("2025-08-01", "EUR", 0.01, feed="sampled")])
    got = {r.month_start: (r.rate, r.feed) for r in R.fx_average_with_fallback(q).collect()}
    assert got == {d("2025-07-01"): (pytest.approx(50.0), "convert"), d("2025-08-01"): (pytest.approx(100.0), "sampled")}


def test_cross_rates_and_month_end(spark):
    q = frame(spark, "fx_quotes", [
        quote("2025-10-31", "JPY", 165.0, base="EUR", feed="snapshot_eur"),
        quote("2025-10-31", "USD", 1.1, base="EUR", feed="snapshot_eur"),
        quote("2025-11-14", "JPY", 170.0, base="EUR", feed="snapshot_eur", fetched=1),
        quote("2025-11-14", "USD", 1.0, base="EUR", feed="snapshot_eur", fetched=1),
        quote("2025-11-20", "USD", 1.0, base="EUR", feed="snapshot_eur", fetched=2),  # no yen quote: nothing
    ])
    (c,) = R.cross_rates(q).where("quote_date = '2025-10-31'").collect()
    assert c.rate == pytest.approx(150.0)
    got = {r.month_start: (r.quote_date, r.rate) for r in R.month_end_rates(q, dt.date(2025, 11, 15)).collect()}
    assert got[d("2025-11-01")] == (d("2025-10-31"), pytest.approx(150.0))
    plain = {r.month_start: r.quote_date for r in R.month_end_rates(q).collect()}
    assert plain[d("2025-11-01")] == d("2025-11-14")


def test_crypto_month_window(spark):
    ticks = frame(spark, "crypto_ticks", [
        dict(symbol="BTC", ts=dt.datetime(2025, 7, 31, 0, 0, 0), price=10.0),
        dict(symbol="BTC", ts=dt.datetime(2025, 7, 31, 0, 0, 1), price=1000.0),
        dict(symbol="BTC", ts=dt.datetime(2025, 7, 1, 0, 0, 0), price=20.0),
        dict(symbol="BTC", ts=dt.datetime(2025, 7, 2), price=float("inf")),
        dict(symbol="ETH", ts=dt.datetime(2025, 7, 2), price=0.0),
    ])
    got = {(r.symbol, r.month_start): (r.usd_month_avg, r.ticks) for r in R.crypto_monthly_average(ticks).collect()}
    assert got == {("BTC", d("2025-07-01")): (15.0, 2)}


def test_rate_merges(spark):
    fx = frame(spark, "fx_rates", [
        dict(currency="USD", month_start=d("2025-01-01"), rate_month_avg=D(150), rate_ttm=D(151), source="month_end"),
        dict(currency="USDT", month_start=d("2025-01-01"), rate_month_avg=D(1), rate_ttm=D(1), source="x"),
        dict(currency="USDT", month_start=d("2024-05-01"), rate_month_avg=D(2), rate_ttm=D(2), source="x"),
        dict(currency="EUR", month_start=d("2025-03-01"), rate_month_avg=D(160), rate_ttm=None, source="x"),
    ])
    pegged = {(r.currency, r.month_start): (r.rate_month_avg, r.rate_ttm, r.source)
              for r in R.peg_stablecoins(fx).collect()}
    assert pegged[("USDT", d("2025-01-01"))] == (D(150), D(151), "peg-USD")
    assert pegged[("USDC", d("2025-01-01"))] == (D(150), D(151), "peg-USD")
    assert pegged[("USDT", d("2024-05-01"))] == (D(2), D(2), "x")
    carried = {(r.currency, r.month_start): r.is_carried for r in R.carry_forward_rates(fx).collect()}
    assert carried[("USD", d("2025-02-01"))] is True and ("USD", d("2025-03-01")) not in carried
    assert carried[("EUR", d("2025-03-01"))] is False and ("EUR", d("2025-04-01")) not in carried
    grid = R.grid_frame(spark, R.month_grid(["USD", "AED"], "2025-01", "2025-02"))
    gaps = sorted((r.currency, r.month_start) for r in R.rate_gaps(fx, grid).collect())
    assert gaps == [("AED", d("2025-01-01")), ("AED", d("2025-02-01")), ("USD", d("2025-02-01"))]


def test_upsert_is_idempotent(spark):
    fx = frame(spark, "fx_rates", [dict(currency="USD", month_start=d("2025-07-01"), rate_month_avg=D(1),
                                        rate_ttm=D(1), source="month_end")])
    q = frame(spark, "fx_quotes", [quote("2025-07-01", "USD", 0.0064)])
    once = R.upsert_fx_rates(fx, q)
    twice = R.upsert_fx_rates(once, q)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    (row,) = once.collect()
    assert (row.rate_month_avg, row.source) == (D("156.25000000"), "monthly_mean")


def response(i, feed, body, status=200, symbols=None, coin=None, base="JPY"):
    return dict(response_id=i, feed=feed, base=base, symbols=symbols, coin=coin, range_start=d("2025-07-01"),
                range_end=d("2025-07-31"), fetched_at=dt.datetime(2025, 8, 1), status=status, body=body)


def test_currency_universe(spark):
    master = frame(spark, "currency_master", [
        dict(code=" usd ", type="fiat", enabled=True), dict(code="XBT", type="Crypto", enabled=None),
        dict(code="AUD", type="fiat", enabled=False), dict(code="JPY", type="fiat", enabled=True),
        dict(code="", type="fiat", enabled=True), dict(code="DAI", type="pegged_usd", enabled=False)])
    ledger = frame(spark, "ledger", [dict(id=1, currency="AUD"), dict(id=2, currency="USDC"), dict(id=3, currency="円")])
    fx = frame(spark, "fx_rates", [dict(currency="ETH", month_start=d("2025-01-01"), rate_month_avg=D(1))])
    crypto = frame(spark, "crypto_rates", [])
    got = sorted(map(tuple, R.currency_universe(master, ledger, fx, crypto).collect()))
    assert got == [("AUD", "fiat"), ("BTC", "crypto"), ("ETH", "crypto"), ("USD", "fiat"), ("USDC", "pegged_usd"),
                   ("円", "fiat")]


def test_rate_matrix_and_table(spark):
    fx = frame(spark, "fx_rates", [
        dict(currency="USD", month_start=d("2025-02-01"), rate_month_avg=D(150), rate_ttm=D(151), source="s"),
        dict(currency="eur", month_start=d("2025-02-01"), rate_month_avg=D(160), rate_ttm=D(161), source="s")])
    crypto = frame(spark, "crypto_rates", [dict(symbol="BTC", month_start=d("2025-02-01"), usd_month_avg=D(2))])
    rows = R.rate_matrix(fx, 2025, ["USD", "EUR", "GBP"]).collect()
    assert len(rows) == 12 and (rows[1].USD, rows[1].EUR, rows[1].GBP) == (D(150), D(160), None)
    table = {(r.month, r.symbol): r.rate for r in R.rate_table(fx, crypto, 2025, ["USD", "BTC", "ETH"], "ttm").collect()}
    assert table[("2025-02", "BTC")] == 302.0 and table[("2025-02", "ETH")] is None and len(table) == 36


def snapshot(i, day, *rates, fetched=None):
    at = dt.datetime.combine(fetched or d(day), dt.time(12))
    return dict(snapshot_id=i, quote_date=d(day), fetched_at=at, rates=list(rates))


def test_sync_refreshes_previous_and_current_month(spark):
    fx = frame(spark, "fx_rates", [dict(currency="USD", month_start=d("2024-12-01"), rate_month_avg=D(1),
                                        rate_ttm=D(1), source="old")])
    crypto = frame(spark, "crypto_rates", [])
    snapshots = frame(spark, "eur_snapshots", [
        snapshot(1, "2024-12-30", ("JPY", 165.0), ("USD", 1.0)),
        snapshot(2, "2024-12-31", ("JPY", 165.0), ("USD", 1.1), ("USD", -1.0)),
        snapshot(3, "2024-12-31", ("USD", 1.3)),  # no yen: the reply before it counts
        snapshot(4, "2024-12-31", ("JPY", 1.0), ("USD", 1.0), fetched=d("2025-01-11"))])  # fetched too late
    ticks = frame(spark, "crypto_ticks", [dict(symbol="BTC", ts=dt.datetime(2025, 1, 5), price=4.0),
                                          dict(symbol="BTC", ts=dt.datetime(2025, 1, 11), price=9.0)])
    ledger = frame(spark, "ledger", [
        dict(id=1, trade_date=d("2024-12-05"), currency="USDT", amount=D(2), rate=None, jpy_amount=D(0)),
        dict(id=2, trade_date=d("2023-01-05"), currency="USD", amount=D(2), rate=D(5), jpy_amount=D(10)),
        dict(id=3, trade_date=d("2023-01-05"), currency="BTC", amount=D(2), rate=D(5), jpy_amount=D(10))])
    months = plans.previous_and_current_month(dt.date(2025, 1, 10))
    assert months == [d("2024-12-01"), d("2025-01-01")]
    out = plans.sync_rates(fx, crypto, snapshots, ticks, None, ledger, months, dt.date(2025, 1, 10))
    fx_rows = {(r.currency, r.month_start): (r.rate_month_avg, r.source) for r in out["fx_rates"].collect()}
    assert fx_rows[("USD", d("2024-12-01"))] == (D(150), "month_end")
    assert fx_rows[("USDT", d("2024-12-01"))] == (D(150), "peg-USD")
    assert [(r.symbol, r.usd_month_avg) for r in out["crypto_rates"].collect()] == [("BTC", D(4))]
    assert {r.id: (r.rate, r.jpy_amount) for r in out["ledger"].collect()} == {1: (D(150), D(300))}
    report = {(str(r.month_start)[:7], r.step, r.symbol): r.rate if r.step != "revalue" else r.rows_revalued
              for r in out["report"].collect()}
    january = {("2025-01", "fiat", "USD"): 150.0, ("2025-01", "crypto", "BTC"): 4.0, ("2025-01", "peg", "USDT"): 150.0,
               ("2025-01", "peg", "USDC"): 150.0, ("2025-01", "revalue", ""): 0}
    december = {("2024-12", "fiat", "USD"): 150.0, ("2024-12", "peg", "USDT"): 150.0, ("2024-12", "peg", "USDC"): 150.0,
                ("2024-12", "revalue", ""): 1}
    assert report == january | december


def test_rate_options(spark):
    fx = frame(spark, "fx_rates", [
        dict(currency="USD", month_start=d("2025-01-01"), rate_month_avg=D(150), rate_ttm=D(151), source="s"),
        dict(currency="USD", month_start=d("2025-02-01"), rate_month_avg=D(152), rate_ttm=D(153), source="s"),
        dict(currency="EUR", month_start=d("2025-01-01"), rate_month_avg=D(160), rate_ttm=D(160), source="s"),
        dict(currency="EUR", month_start=d("2025-05-01"), rate_month_avg=D(170), rate_ttm=D(170), source="s")])
    carried = {(r.currency, r.month_start): (r.rate_month_avg, r.is_carried)
               for r in R.carry_forward_rates(fx, max_months=2).collect()}
    assert carried[("EUR", d("2025-02-01"))] == (D(160), True) and carried[("EUR", d("2025-03-01"))] == (D(160), True)
    assert ("EUR", d("2025-04-01")) not in carried
    labels = [r.month for r in R.rate_matrix(fx, 2025, ["USD"], labels="kanji").collect()]
    assert labels[:2] == ["1月", "2月"] and labels[-1] == "12月"
    crypto = frame(spark, "crypto_rates", [dict(symbol="BTC", month_start=d("2025-01-01"), usd_month_avg=D(2))])
    table = {(r.month, r.symbol): (r.rate, r.is_placeholder) for r in
             R.rate_table(fx, crypto, 2025, ["BTC", "ETH"], placeholders={"BTC": 65000, "ETH": 3500}).collect()}
    assert table[("2025-01", "BTC")] == (300.0, False)
    assert table[("2025-02", "BTC")] == (65000 * 152.0, True) and table[("2025-02", "ETH")] == (3500 * 152.0, True)
    assert table[("2025-03", "ETH")] == (None, False)


def test_month_end_from_direct_quotes(spark):
    q = frame(spark, "fx_quotes", [
        quote("2025-10-30", "JPY", 150.0, base="USD", feed="historical"),
        quote("2025-10-31", "JPY", 151.0, base="USD", feed="historical"),
        quote("2025-10-31", "JPY", float("nan"), base="GBP", feed="historical"),
        quote("2025-10-31", "JPY", 7.0, base="JPY", feed="historical"),
    ])
    got = {r.currency: (r.quote_date, r.rate) for r in R.month_end_rates(q, direct=True).collect()}
    assert got == {"USD": (d("2025-10-31"), 151.0), "GBP": (d("2025-10-31"), None), "JPY": (d("2025-10-31"), 1.0)}


def test_rates_too_large_to_store_are_left_out(spark):
    # Made-up quote: a tiny positive value whose reciprocal does not fit decimal(20,8).
    q = frame(spark, "fx_quotes", [quote("2025-07-01", "XXX", 1e-20), quote("2025-07-01", "USD", 0.0064)])
    rows = {r.currency: r.rate_month_avg for r in R.upsert_fx_rates(frame(spark, "fx_rates", []), q).collect()}
    assert rows == {"USD": D("156.25000000")}


def test_ticks_within_the_second_after_the_cut_off_count_for_no_month(spark):
    ticks = spark.sql("""SELECT 'BTC' AS symbol, timestamp'2025-07-31 00:00:00' AS ts, 10D AS price
                         UNION ALL SELECT 'BTC', timestamp'2025-07-31 00:00:00.5', 1000D""")
    assert [(r.usd_month_avg, r.ticks) for r in R.crypto_monthly_average(ticks).collect()] == [(10.0, 1)]


def test_upserts_report_rates_too_large_to_store(spark, scratch):
    ticks = [dict(symbol=s, ts=dt.datetime(2025, 7, 1), price=p) for s, p in (("BTC", 5.0), ("ETH", 1e13))]
    frame(spark, "crypto_ticks", ticks).write.parquet(f"{scratch}/crypto_ticks.parquet")
    frame(spark, "fx_quotes", [quote("2025-07-01", "USD", 0.01), quote("2025-07-01", "EUR", 1e-13)]).write.parquet(f"{scratch}/fx_quotes.parquet")
    for name in ("fx_rates", "crypto_rates"):
        frame(spark, name, []).write.parquet(f"{scratch}/{name}.parquet")
    assert plans.run_upsert_fx_rates(spark, scratch, f"{scratch}/fx") == 1
    assert plans.run_upsert_crypto_rates(spark, scratch, f"{scratch}/coins") == 1
    assert [r.currency for r in spark.read.parquet(f"{scratch}/fx/too_large").collect()] == ["EUR"]
    assert [r.symbol for r in spark.read.parquet(f"{scratch}/coins/too_large").collect()] == ["ETH"]
