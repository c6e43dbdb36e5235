"""Jobs that read files and write tables: CSV uploads, commits, inserts, patches, revaluation, rate syncs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kakeibo.operators import pricing as P
from kakeibo.plans import ingest, rates
from kakeibo.sources.schemas import LEDGER_FIELDS, SCHEMAS
from kakeibo.sources.tables import read_ledger_by_month, read_table, write_ledger_by_month


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def copy_tables(spark, src, dst, **replace):
    """A table folder with every table of ``src``, some replaced by given DataFrames."""
    for name in SCHEMAS:
        df = replace.get(name)
        if df is None:
            df = read_table(spark, src, name)
        df.write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_insert_and_patch_jobs(spark, tables, scratch):
    statuses = ingest.run_insert_manual_entries(spark, tables, f"{scratch}/ins")
    assert sum(statuses.values()) == read_table(spark, tables, "entries").count()
    created = spark.read.parquet(f"{scratch}/ins/created")
    assert created.count() == statuses.get("created", 0)
    problems = ingest.run_patch_ledger(spark, tables, f"{scratch}/patch", extended=True)
    assert {r.problem for r in problems.collect()} <= {"unknown_id", "empty"}
    assert read_ledger_by_month(spark, f"{scratch}/patch/ledger").count() == read_table(spark, tables, "ledger").count()


def test_revalue_rewrites_only_given_months(spark, tables, scratch):
    path = f"{scratch}/ledger"
    ledger = read_table(spark, tables, "ledger")
    write_ledger_by_month(ledger, path)
    changed = ingest.run_revalue_ledger(spark, path, tables, ["2025-07"])
    after = read_ledger_by_month(spark, path)
    assert after.count() == ledger.count()
    outside = after.where(F.col("month_start") != F.lit(dt.date(2025, 7, 1))).select(*LEDGER_FIELDS)
    before = ledger.where(~((F.col("trade_date") >= "2025-07-01") & (F.col("trade_date") < "2025-08-01")))
    assert outside.exceptAll(before.select(*LEDGER_FIELDS)).count() == 0
    july = ledger.where((F.col("trade_date") >= "2025-07-01") & (F.col("trade_date") < "2025-08-01"))
    priced = P.with_table_rate(july, read_table(spark, tables, "fx_rates"), read_table(spark, tables, "crypto_rates"))
    assert changed == priced.where(F.col("table_rate").isNotNull()).count()


def test_rate_jobs(spark, tables, scratch):
    gaps = rates.run_backfill_fx_rates(spark, tables, f"{scratch}/bf")
    written = spark.read.parquet(f"{scratch}/bf/fx_rates")
    assert gaps.join(written, ["currency", "month_start"], "left_semi").count() == 0
    report = rates.run_sync_monthly_rates(spark, tables, f"{scratch}/sync", as_of=dt.date(2025, 8, 2))
    months = {r.month_start for r in report.collect()}
    assert months <= {dt.date(2025, 7, 1), dt.date(2025, 8, 1)}
    for name in ("fx_rates", "crypto_rates", "ledger"):
        assert spark.read.parquet(f"{scratch}/sync/{name}").count() > 0


def test_reports_as_json(spark, tables, scratch):
    from kakeibo.plans import reports
    from kakeibo.sources.tables import write_report_json

    write_report_json(reports.dashboard_summary(spark, tables), f"{scratch}/dash")
    assert sorted(r.view for r in spark.read.json(f"{scratch}/dash").collect()) == [
        "corporate", "personal", "total", "unassigned"]


def test_insert_appends_to_a_partitioned_ledger_once(spark, tables, scratch):
    path = f"{scratch}/ledger"
    ledger = read_table(spark, tables, "ledger")
    write_ledger_by_month(ledger, path)
    first = ingest.run_insert_manual_entries(spark, tables, f"{scratch}/i1", ledger_path=path)
    after_first = read_ledger_by_month(spark, path)
    assert after_first.count() == ledger.count() + first.get("created", 0)
    assert after_first.where(F.col("created").isNotNull()).count() == after_first.count() - ledger.where(
        F.col("created").isNull()).count()
    second = ingest.run_insert_manual_entries(spark, tables, f"{scratch}/i2", ledger_path=path)
    assert second.get("created", 0) == 0
    assert read_ledger_by_month(spark, path).count() == after_first.count()
    assert after_first.select("id").distinct().count() == after_first.count()


def test_rate_table_and_category_jobs(spark, tables, scratch):
    fx_rows = rates.run_upsert_fx_rates(spark, tables, f"{scratch}/up")
    assert spark.read.parquet(f"{scratch}/up/fx_rates").count() == fx_rows
    assert rates.run_upsert_crypto_rates(spark, tables, f"{scratch}/uc") > 0
    pegged = rates.run_peg_stablecoins(spark, tables, f"{scratch}/peg")
    assert spark.read.parquet(f"{scratch}/peg/fx_rates").where("source = 'peg-USD'").count() <= pegged
    path = f"{scratch}/ledger"
    ledger = read_table(spark, tables, "ledger")
    write_ledger_by_month(ledger, path)
    july = (F.col("trade_date") >= "2025-07-01") & (F.col("trade_date") < "2025-08-01")
    want = ledger.where(july & (F.col("flow_type") == "OUT") & F.col("category_id").isNull()).count()
    assert ingest.run_backfill_category(spark, path, "2025-07", "OUT", 3) == want
    after = read_ledger_by_month(spark, path)
    assert after.count() == ledger.count()
    assert after.where(july & (F.col("flow_type") == "OUT") & F.col("category_id").isNull()).count() == 0


def test_patch_job_keeps_load_times(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    ingest.run_patch_ledger(spark, tables, f"{scratch}/patched")
    before, after = read_table(spark, tables, "ledger"), read_ledger_by_month(spark, f"{scratch}/patched/ledger")
    assert before.select("id", "created").exceptAll(after.select("id", "created")).count() == 0
