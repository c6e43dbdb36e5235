"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from kakeibo.session import build_session
from kakeibo.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="kakeibo-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kakeibo-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="kakeibo-test-")


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema from dicts (missing columns are NULL)."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def D(s) -> Decimal:
    return Decimal(str(s))


def ledger_row(i, date, account, flow, jpy, segment, memo="", category2=None, currency="JPY", amount=None,
               rate=None, **kw):
    row = dict(id=i, trade_date=d(date), account_name=account, flow_type=flow, category2_name=category2,
               jpy_amount=D(jpy), memo=memo, segment=segment, currency=currency,
               amount=D(amount if amount is not None else jpy), rate=D(rate) if rate is not None else None,
               source="csv", content="")
    row.update(kw)
    return row


@pytest.fixture()
def small_ledger(spark):
    """Twelve rows around July 2025 covering views, transfers, deleted memos and balances."""
    rows = [
        ledger_row(1, "2025-06-30", "A", "IN", 1000, "corporate"),
        ledger_row(2, "2025-06-15", "A", "CF_IN", 500, "corporate", category2="月末残高"),
        ledger_row(3, "2025-07-01", "A", "IN", 15000, "corporate"),
        ledger_row(4, "2025-07-31", "A", "OUT", 4000, "corporate_invest"),
        ledger_row(5, "2025-07-10", "B", "IN", 2000, "personal", memo=None),
        ledger_row(6, "2025-07-11", "B", "IN", 300, "personal", memo="x削除済み"),
        ledger_row(7, "2025-07-12", "B", "OUT", 700, "personal", category2="資金移動(送金)"),
        ledger_row(8, "2025-07-31", "B", "CF_IN", 9000, "personal", category2="月末残高"),
        ledger_row(9, "2025-07-20", "C", "IN", 50, None),
        ledger_row(10, "2025-07-21", "B", "OUT", 100, "personal_invest"),
        ledger_row(11, "2025-07-22", "A", "CF_OUT", 60, "corporate"),
        ledger_row(12, "2025-08-01", "A", "IN", 7, "corporate"),
    ]
    return frame(spark, "ledger", rows)
