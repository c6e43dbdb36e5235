"""Pricing, manual entries, upserts, patches and fresh ids."""

from __future__ import annotations

import datetime as dt

from conftest import D, d, frame, ledger_row
from pyspark.sql import functions as F

from kakeibo.functions.ledger import yen
from kakeibo.operators import entries as E
from kakeibo.operators import pricing as P


def rates(spark, fx=(), crypto=()):
    fx_df = frame(spark, "fx_rates", [dict(currency=c, month_start=d(m), rate_month_avg=D(r), rate_ttm=D(r),
                                           source="monthly_mean") for c, m, r in fx])
    cr_df = frame(spark, "crypto_rates", [dict(symbol=s, month_start=d(m), usd_month_avg=D(r)) for s, m, r in crypto])
    return fx_df, cr_df


def test_yen_rounds_once(spark):
    df = spark.createDataFrame([(D("0.00000001"), D("4999.99999999"))], "a decimal(20,8), r decimal(20,8)")
    assert df.select(yen(F.col("a"), F.col("r"))).first()[0] == D("0.0000")


def staged(row_num, currency, amount, rate=None, jpy=None, date="2025-07-10"):
    return dict(source_file="p.csv", row_num=row_num, trade_date=date, account_name="A", flow_type="IN",
                amount=D(amount) if amount is not None else None, currency=currency,
                rate=D(rate) if rate is not None else None, jpy_amount=D(jpy) if jpy is not None else None,
                created=dt.datetime(2025, 7, 11))


def test_csv_pricing_cells(spark):
    fx, crypto = rates(spark, fx=[("USD", "2025-07-01", 150), ("EUR", "2025-07-01", 160)],
                       crypto=[("BTC", "2025-07-01", 60)])
    st = frame(spark, "staging", [
        staged(1, "BTC", 2, rate=100),          # coin rate wins the stored rate, supplied rate the multiplier
        staged(2, "AED", 10),                   # no rate anywhere: rate 1, yen 10
        staged(3, "USD", 10, date="2024-05-03"),  # no USD row: rate NULL, yen 0
        staged(4, "BTC", 10, date="2024-05-03"),  # no coin rate: rate 1, yen 0
        staged(5, "円", 5),                      # JPY alias: rate 1, yen 5
        staged(6, "EUR", 2, jpy=7),             # supplied yen amount wins
        staged(7, "usdt", 1),                   # USD group
        staged(8, None, None),                  # blank currency is JPY, NULL amount is 0
    ])
    got = {r.source_hash: r for r in P.price_csv_rows(st, fx, crypto).collect()}
    by_amount = {(r.currency, r.amount): (r.rate, r.jpy_amount) for r in got.values()}
    assert by_amount[("BTC", D(2))] == (D(9000), D(200))
    assert by_amount[("AED", D(10))] == (D(1), D(10))
    assert by_amount[("USD", D(10))] == (None, D(0))
    assert by_amount[("BTC", D(10))] == (D(1), D(0))
    assert by_amount[("JPY", D(5))] == (D(1), D(5))
    assert by_amount[("EUR", D(2))] == (D(160), D(7))
    assert by_amount[("USDT", D(1))] == (D(150), D(150))
    assert by_amount[("JPY", D(0))] == (D(1), D(0))


def entry(item, **kw):
    base = dict(request_id=1, item_no=item, received_at=dt.datetime(2025, 7, 2, 0, 0, item), trade_date="2025-07-01",
                account_name="A", flow_type="IN", amount="100", currency="USD", rate=None, segment="corporate")
    base.update(kw)
    return base


def test_validate_entries_first_error(spark):
    es = frame(spark, "entries", [
        entry(1), entry(2, trade_date="2025-7-1"), entry(3, account_name="  "), entry(4, flow_type="transfer"),
        entry(5, amount="-5"), entry(6, currency="円"), entry(7, flow_type="cashflow", segment="法人投資"),
        entry(8, amount="1e3"), entry(9, category=" 食費 ", category2_name=""),
    ])
    got = {r.item_no: r for r in E.validate_entries(es).collect()}
    assert [got[i].error for i in range(1, 10)] == [None, "trade_date", "account_name", "flow_type", "amount",
                                                    "currency", None, None, None]
    assert (got[7].flow_type, got[7].segment) == ("CF_IN", "corporate_invest")
    assert (got[9].category_name, got[9].category2_name) == ("食費", None)


def test_manual_fingerprint_example_and_pricing(spark):
    fx, crypto = rates(spark, fx=[("USD", "2025-07-01", 150)], crypto=[("BTC", "2025-07-01", 2)])
    es = frame(spark, "entries", [entry(1), entry(2, currency="AED"), entry(3, currency="xbt", amount="0.5"),
                                  entry(4, currency="JPY", rate="0"), entry(5, currency="JPY", rate="2")])
    got = {r.item_no: r for r in E.priced_entries(es, fx, crypto).collect()}
    assert got[1].source_hash == "ac4554c75c38222cadd25aa9e5428e58"
    assert (got[1].rate, got[1].jpy_amount) == (D(150), D(15000))
    assert got[2].error == "rate"
    assert (got[3].currency, got[3].rate, got[3].jpy_amount) == ("BTC", D(300), D(150))
    assert (got[4].error, got[4].rate, got[5].rate) == ("rate", None, D(2))  # a supplied 0 is not replaced


def patch(pid, id_, t, **kw):
    base = dict(patch_id=pid, id=id_, received_at=dt.datetime(2026, 1, 1, 0, 0, t))
    base.update(kw)
    return base


def test_revalue(spark):
    fx, crypto = rates(spark, fx=[("USD", "2025-07-01", 150), ("EUR", "2025-07-01", 160)],
                       crypto=[("ETH", "2025-07-01", 2)])
    ledger = frame(spark, "ledger", [
        ledger_row(1, "2025-07-01", "A", "IN", 0, "corporate", currency="USDC", amount=2, rate=None),
        ledger_row(2, "2025-07-01", "A", "IN", 0, "corporate", currency="ETH", amount=1, rate=1),
        ledger_row(3, "2025-07-01", "A", "IN", 9, "corporate", currency="AED", amount=1, rate=9),
        ledger_row(4, "2025-07-01", "A", "IN", 9, "corporate", currency="JPY", amount=3, rate=2),
    ]).drop("created")
    got = {r.id: (r.rate, r.jpy_amount) for r in P.revalue(ledger, fx, crypto).collect()}
    assert got == {1: (D(150), D(300)), 2: (D(300), D(300)), 3: (D(9), D(9)), 4: (D(1), D(3))}
    keep = {r.id: r.rate for r in P.revalue(ledger, fx, crypto, recalc=False).collect()}
    assert keep == {1: D(150), 2: D(1), 3: D(9), 4: D(2)}
