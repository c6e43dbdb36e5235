"""Cleaning rules: numbers, currencies, dates, fingerprints, uploads and staging."""

from __future__ import annotations

import datetime as dt

from conftest import D
from pyspark.sql import functions as F

from kakeibo.functions.codes import normalize_currency
from kakeibo.functions.dates import parse_trade_date
from kakeibo.functions.text import clean_csv_number, decimal_text, plain_decimal


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_csv_number_cleaning(spark):
    values = ["¥1,234.50", "１２３", "－500", "−500", "(500)", "▲500", "1e3", ".5", "1.2.3", "", None, "　７　", "①"]
    got = one_column(spark, values, clean_csv_number)
    assert got == [D("1234.5"), D(123), D(-500), D(500), D(500), D(500), D(13), None, None, None, None, D(7), D(1)]


def test_plain_decimal_rejects_non_plain_forms(spark):
    values = ["1,000", "¥500", "abc", "0", "-5", "NaN", "Infinity", "1e3", " 42.5 ", "", None, ".5", "+3"]
    got = one_column(spark, values, plain_decimal)
    assert got == [None, None, None, D(0), D(-5), None, None, D(1000), D("42.5"), None, None, D("0.5"), D(3)]


def test_decimal_text(spark):
    df = spark.createDataFrame([(D("100.5"),), (D("100"),), (D("0"),), (D("0.00000001"),), (None,)], "v decimal(20,8)")
    assert [r[0] for r in df.select(decimal_text(F.col("v"))).collect()] == ["100.5", "100", "0", "0.00000001", None]


def test_currency_policies(spark):
    raw = [None, "", " ", "円", "yen", "NT$", "ntd", "xbt", "WBTC", "U SD", "ＵＳＤ", " usd　"]
    uni = one_column(spark, raw, lambda c: normalize_currency(c, "universe"))
    csv = one_column(spark, raw, lambda c: normalize_currency(c, "csv"))
    man = one_column(spark, raw, lambda c: normalize_currency(c, "manual"))
    assert uni == [None, None, None, "円", "JPY", "TWD", "TWD", "BTC", "BTC", "U SD", "ＵＳＤ", "USD"]
    assert csv == ["JPY", "JPY", "JPY", "JPY", "JPY", "TWD", "TWD", "BTC", "BTC", "USD", "ＵＳＤ", "USD　"]
    assert man == [None, None, None, None, "JPY", "NT", "TWD", "BTC", "BTC", "USD", None, "USD"]


def test_trade_date_parsing(spark):
    values = ["2025/7/1", "2025-07-01", "20250701", "", "2025-02-30", " 2025-07-01", "7/1/2025", None]
    got = one_column(spark, values, parse_trade_date)
    assert got == [dt.date(2025, 7, 1), dt.date(2025, 7, 1), None, None, None, None, None, None]


def staged(**kw):
    base = dict(source_file="a.csv", row_num=1, trade_date="2025/7/1", account_name="A", flow_type="IN",
                amount=D(100), currency="USD", segment="法人資産", created=dt.datetime(2025, 7, 2))
    base.update(kw)
    return base


def cells(pairs):
    return [dict(header=h, value=v) for h, v in pairs]
