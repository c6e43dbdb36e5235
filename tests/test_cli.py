"""The command line runs reports and jobs against a table folder."""

from __future__ import annotations

import datetime as dt
import os

from kakeibo.__main__ import main


def test_report_with_parameters(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    main(["report", "account_totals", tables, f"{scratch}/acct", "--param", "month=2025-06", "--param", "view=personal"],
         spark=spark)
    rows = spark.read.json(f"{scratch}/acct").collect()
    assert all(r.segment in ("personal", "personal_invest") for r in rows)


def test_commit_and_sync_jobs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    counts = main(["commit", tables, f"{scratch}/commit"], spark=spark)
    assert set(counts) == {"inserted", "updated", "rejected"}
    main(["sync", tables, f"{scratch}/sync", "--as-of", "2025-08-02"], spark=spark)
    months = {r.month_start for r in spark.read.parquet(f"{scratch}/sync/report").collect()}
    assert months <= {dt.date(2025, 7, 1), dt.date(2025, 8, 1)}


def test_stage_and_categorize(spark, data_root, scratch):
    from kakeibo.sources.tables import read_table, write_ledger_by_month

    tables = os.path.join(data_root, "sf0.001")
    staged = main(["stage", tables, f"{scratch}/staging"], spark=spark)
    assert staged["staged"] == read_table(spark, tables, "upload_records").count()
    ledger = read_table(spark, tables, "ledger")
    write_ledger_by_month(ledger, f"{scratch}/ledger")
    out = main(["categorize", f"{scratch}/ledger", "--month", "2025-07", "--category-id", "3"], spark=spark)
    want = ledger.where("trade_date >= '2025-07-01' AND trade_date < '2025-08-01' AND flow_type = 'OUT' "
                        "AND category_id IS NULL").count()
    assert out["changed"] == want
