"""Gains by first in, first out, and the rate history rebuilt from replies, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import d, frame, ledger_row
from kakeibo.plans import rates

AT = dt.datetime(2025, 8, 1)


def trade(i, date, flow, units, jpy, currency="USD", **kw):
    return ledger_row(i, date, "A", flow, jpy, None, currency=currency, amount=units, **kw)


def test_rates_are_rebuilt_from_replies_alone(spark, scratch):
    def reply(i, feed, body, base="JPY", day="2025-07-31", status=200, coin=None, symbols=None):
        return dict(response_id=i, feed=feed, base=base, symbols=symbols, coin=coin, range_start=d(day), range_end=d(day), fetched_at=AT,
                    status=status, body=body if isinstance(body, str) else json.dumps(body))

    noon = int(dt.datetime(2025, 7, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    frame(spark, "provider_responses", [
        reply(1, "historical", {"rates": {"JPY": 150.0}}, base="USD"),             # yen per dollar, to be inverted
        reply(2, "snapshot_eur", {"success": True, "rates": {"JPY": 160.0, "USD": 1.1, "GBP": 0.8, "USDT": 2.0}}, base="EUR"),
        reply(3, "coin_chart", {"prices": [[noon, 100.0], [noon, 300.0]]}, coin="bitcoin"),
        reply(4, "coin_chart", {"prices": [[noon + 40 * 86_400_000, 5.0]]}, coin="ethereum"),  # August has no USD rate
        reply(5, "convert", "<html>", symbols="AED"), reply(6, "convert", "", status=500), reply(7, "convert", {"result": "x"}, symbols="AED"),
    ]).write.parquet(f"{scratch}/provider_responses.parquet")
    got = {r.symbol: (str(r.month_start), r.jpy_rate, r.source) for r in rates.rebuild_rates_from_responses(spark, scratch).collect()}
    july = "2025-07-01"
    assert got == {
        "USD": (july, pytest.approx(150), "historical"), "GBP": (july, pytest.approx(200), "snapshot_eur"),
        "USDT": (july, pytest.approx(150), "peg-USD"), "USDC": (july, pytest.approx(150), "peg-USD"), "BTC": (july, pytest.approx(30_000), "coin_chart")}
    unusable = {r.response_id: r.reason for r in rates.run_rebuild_rates(spark, scratch, f"{scratch}/out").collect()}
    assert unusable == {5: "not_json", 6: "status", 7: "no_value"}
    assert spark.read.parquet(f"{scratch}/out/fx_rates").count() == 4 and spark.read.parquet(f"{scratch}/out/crypto_rates").count() == 2
