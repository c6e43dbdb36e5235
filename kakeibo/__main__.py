"""Command line: run a ledger job or write a report as JSON.

    spark-submit --py-files kakeibo.zip kakeibo/__main__.py report dashboard_summary /data/tables /data/out/dash \\
        --param month=2025-07
    spark-submit --py-files kakeibo.zip kakeibo/__main__.py commit /data/tables /data/out/commit-2025-07-31
    python -m kakeibo sync /data/tables /data/out/sync --as-of 2025-08-01 --master "local[*]"
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from kakeibo.plans import closing, ingest, rates, reports
from kakeibo.session import build_session
from kakeibo.sources.tables import read_table, write_report_json
from kakeibo.sources.uploads import read_csv_uploads, stage_uploads

REPORT_MODULES = (reports, ingest, rates)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def _params(pairs: list[str], fn) -> dict:
    """``key=value`` pairs converted to the types of ``fn``'s defaults (int, bool, list, date or text)."""
    defaults = {k: p.default for k, p in inspect.signature(fn).parameters.items()}
    out = {}
    for pair in pairs:
        key, _, text = pair.partition("=")
        default = defaults.get(key)
        if isinstance(default, bool):
            out[key] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, list):
            out[key] = text.split(",")
        elif isinstance(default, int):
            out[key] = int(text)
        elif isinstance(default, dt.datetime):
            out[key] = dt.datetime.fromisoformat(text)
        elif isinstance(default, dt.date):
            out[key] = dt.date.fromisoformat(text)
        else:
            out[key] = text
    return out


def main(argv: list[str] | None = None, spark=None) -> dict:
    parser = argparse.ArgumentParser(prog="kakeibo", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["report", "stage", "stage-csv", "close", "commit", "insert", "patch", "revalue", "categorize",
                                        "upsert-fx", "upsert-crypto", "peg", "backfill", "sync"])
    parser.add_argument("args", nargs="+", help="report: NAME TABLES OUT; stage: TABLES STAGING; stage-csv: CSV_FOLDER "
                                                "STAGING; close: TABLES BOOKS; revalue: TABLES "
                                                "LEDGER; categorize: LEDGER; other jobs: TABLES OUT")
    parser.add_argument("--param", action="append", default=[], help="report parameter as key=value")
    parser.add_argument("--extended", action="store_true", help="patch: use the extended rules")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="sync: run date")
    parser.add_argument("--month", action="append", default=[], help="revalue, categorize, sync: month YYYY-MM")
    parser.add_argument("--flow", default="OUT", help="categorize: flow type")
    parser.add_argument("--category-id", type=int, help="categorize: category id to set")
    parser.add_argument("--ledger", help="insert: a month-partitioned ledger to append created rows to")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    opts = parser.parse_args(argv)
    spark = spark or build_session(opts.master)

    if opts.job == "report":
        name, tables, out = opts.args
        fn = _report(name)
        write_report_json(fn(spark, tables, **_params(opts.param, fn)), out)
        return {"written": out}
    if opts.job == "categorize":
        (ledger_path,) = opts.args
        if opts.category_id is None or len(opts.month) != 1:
            parser.error("categorize needs one --month and --category-id")
        return {"changed": ingest.run_backfill_category(spark, ledger_path, opts.month[0], opts.flow,
                                                        opts.category_id)}
    tables, out = opts.args
    if opts.job == "stage":
        return {"staged": stage_uploads(read_table(spark, tables, "upload_records"), out)}
    if opts.job == "stage-csv":
        return {"staged": stage_uploads(read_csv_uploads(spark, tables), out)}
    if opts.job == "close":
        return {"months": closing.run_close_books(spark, tables, out).select("month").distinct().count()}
    if opts.job == "revalue":
        return {"changed": ingest.run_revalue_ledger(spark, out, tables, opts.month or None)}
    if opts.job == "upsert-fx":
        return {"rows": rates.run_upsert_fx_rates(spark, tables, out)}
    if opts.job == "upsert-crypto":
        return {"rows": rates.run_upsert_crypto_rates(spark, tables, out)}
    if opts.job == "peg":
        return {"rows": rates.run_peg_stablecoins(spark, tables, out)}
    if opts.job == "commit":
        return ingest.run_commit_csv_import(spark, tables, out)
    if opts.job == "insert":
        return ingest.run_insert_manual_entries(spark, tables, out, ledger_path=opts.ledger)
    if opts.job == "patch":
        problems = ingest.run_patch_ledger(spark, tables, out, extended=opts.extended)
        write_report_json(problems, f"{out}/problems")
        return {"written": out}
    if opts.job == "backfill":
        write_report_json(rates.run_backfill_fx_rates(spark, tables, out), f"{out}/gaps")
        return {"written": out}
    if len(opts.month) > 1 or not (opts.month or opts.as_of):
        parser.error("sync needs --as-of or one --month")
    rates.run_sync_monthly_rates(spark, tables, out, as_of=opts.as_of, month=opts.month[0] if opts.month else None)
    return {"written": out}


if __name__ == "__main__":
    print(json.dumps(main(sys.argv[1:]), default=str))
