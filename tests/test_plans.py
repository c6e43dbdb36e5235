"""Plan shape: filters reach the scan, rate lookups are broadcast, the ledger is not shuffled, no Python UDFs."""

from __future__ import annotations

import inspect
import os

import pytest

from kakeibo.plans import ingest, rates, reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ledger_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Scan parquet" in line and "ledger.parquet" in line]


def test_month_filter_and_columns_reach_the_scan(spark, tables):
    plan = physical(reports.dashboard_summary(spark, tables))
    (scan,) = ledger_scans(plan)
    assert "GreaterThanOrEqual(trade_date,2025-06-01)" in scan and "LessThan(trade_date,2025-08-01)" in scan
    assert "content" not in scan and "source_hash" not in scan


@pytest.mark.parametrize("query", [ingest.revalue_ledger, ingest.rate_missing_report, ingest.revaluation_impact])
def test_rate_lookup_is_broadcast(spark, tables, query):
    plan = physical(query(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_commit_splits_the_ledger_against_a_broadcast_fingerprint_set(spark, tables):
    plan = physical(ingest.commit_csv_import(spark, tables))
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan
    # Only the batch and the matched rows may be shuffled, never the ledger's full column set.
    exchanged = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("content" not in line for line in exchanged)


def batch_queries():
    """Every (spark, tables_dir) job of the plan modules that returns a DataFrame without running a stream."""
    skip = {"ingest_staging_incrementally", "rewrite_ledger_by_month"}
    for module in (reports, ingest, rates):
        for name, fn in sorted(vars(module).items()):
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith(("_", "run_"))
                    and name not in skip and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]):
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("query", list(batch_queries()))
def test_no_python_in_the_plan(spark, tables, query):
    plan = physical(query(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", [ingest.insert_manual_entries, ingest.import_audit, ingest.already_imported,
                                   ingest.import_diff_by_file])
def test_ledger_matches_stream_the_ledger_past_a_broadcast_set(spark, tables, query):
    plan = physical(query(spark, tables))
    assert "LeftSemi, BuildRight" in plan


@pytest.mark.parametrize("query", [reports.dashboard_summary, reports.dashboard_summary_all_months,
                                   reports.monthly_series, reports.account_totals, reports.account_month_flows,
                                   reports.period_summary, reports.flow_breakdown, reports.gross_totals,
                                   reports.currency_exposure_by_month])
def test_reports_never_read_long_text_columns(spark, tables, query):
    for scan in ledger_scans(physical(query(spark, tables))):
        read_schema = scan.split("ReadSchema:")[1]
        assert "content" not in read_schema and "source_hash" not in read_schema
