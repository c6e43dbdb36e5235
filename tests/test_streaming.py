"""Streams equal their batch counterparts across restarts, replays and arrival orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import D, frame, ledger_row
from pyspark.sql import Window
from pyspark.sql import functions as F
from kakeibo.sources import tables as ledger_tables
from kakeibo.sources.tables import read_ledger_by_month, write_ledger_by_month


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def land_in_parts(df, landing, parts, order_by, reverse=False):
    """Write ``df`` as ``parts`` files named so the stream reads them in the chosen order."""
    order = F.col(order_by).desc() if reverse else F.col(order_by)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    return [f"{landing}/part-{i:03d}" for i in range(1, parts + 1)]


def move_into(spark, sources, landing_dir):
    """Copy landed part folders' files into the watched folder (a new file per part)."""
    for src in sources:
        spark.read.parquet(src).coalesce(1).write.mode("append").parquet(landing_dir)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def staged_row(row_num, date, amount, category2=None):
    return dict(source_file="p.csv", row_num=row_num, trade_date=date, account_name="A", flow_type="IN", amount=D(amount),
                currency="JPY", category2=category2, created=dt.datetime(2025, 7, row_num))


def dates_by_id(df):
    return sorted((r.id, str(r.trade_date)) for r in df.collect())


COMMITTED = [(1, "2025-03-05"), (2, "2025-03-06")]


def test_months_are_replaced_together(spark, scratch):
    path = f"{scratch}/ledger"
    first = frame(spark, "ledger", [ledger_row(1, "2025-01-02", "A", "IN", 1, None), ledger_row(2, "2025-02-02", "A", "IN", 1, None), dict(id=3)])
    write_ledger_by_month(first, path)
    january = dt.date(2025, 1, 1)
    write_ledger_by_month(frame(spark, "ledger", []), path, [january])
    assert dates_by_id(read_ledger_by_month(spark, path)) == [(2, "2025-02-02"), (3, "None")]
    write_ledger_by_month(frame(spark, "ledger", [ledger_row(4, "2025-01-09", "A", "IN", 1, None)]), path, [january, None])
    ledger_tables.add_to_ledger_by_month(frame(spark, "ledger", [ledger_row(5, "2025-01-10", "A", "IN", 1, None)]), path)
    assert dates_by_id(read_ledger_by_month(spark, path)) == [(2, "2025-02-02"), (4, "2025-01-09"), (5, "2025-01-10")]
    with pytest.raises(ValueError, match="2025-02-01"):
        write_ledger_by_month(first, path, [january, None])
    write_ledger_by_month(frame(spark, "ledger", []), path)
    assert not read_ledger_by_month(spark, path).count()
    with pytest.raises(FileNotFoundError):
        read_ledger_by_month(spark, f"{scratch}/nowhere")
