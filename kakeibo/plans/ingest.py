"""Ingest and ledger-maintenance jobs over a table directory.

Query functions take ``(spark, tables_dir)`` and return lazy DataFrames.  The
``run_*`` jobs also write their results (always to new locations given by the
caller) and report counts observed during the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kakeibo.functions.codes import normalize_currency
from kakeibo.functions.dates import month_bounds
from kakeibo.operators import entries as E
from kakeibo.operators import merges as M
from kakeibo.operators import pricing as P
from kakeibo.operators import staging as S
from kakeibo.session import scratch_dir
from kakeibo.sources.schemas import LEDGER_FIELDS
from kakeibo.sources.tables import (
    add_to_ledger_by_month,
    empty_table,
    read_ledger_by_month,
    read_table,
    write_ledger_by_month,
)
from kakeibo.sources.uploads import conform_uploads

SNAPSHOT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


# --- staging -------------------------------------------------------------------

def stage_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    (records,) = _t(spark, tables_dir, "upload_records")
    return conform_uploads(records)


def fingerprint_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    (staging,) = _t(spark, tables_dir, "staging")
    return S.fingerprint_staging(staging)


def dedup_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    (staging,) = _t(spark, tables_dir, "staging")
    return S.dedup_staging(staging).select("source_hash", "source_file", "row_num", "trade_date", "category2",
                                           "created")


def quarantine_staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    (staging,) = _t(spark, tables_dir, "staging")
    return S.quarantine_rejects(staging)


def parse_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (staging,) = _t(spark, tables_dir, "staging")
    return S.parse_trade_dates(staging)


def import_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, ledger = _t(spark, tables_dir, "staging", "ledger")
    return S.import_audit(staging, ledger)


def already_imported(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, ledger = _t(spark, tables_dir, "staging", "ledger")
    return S.already_imported(staging, ledger)


def import_preview(spark: SparkSession, tables_dir: str, rows: int = 3) -> DataFrame:
    """The first staged rows by file and row number, shown beside the import audit."""
    (staging,) = _t(spark, tables_dir, "staging")
    return S.import_preview(staging, rows)


def import_diff_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, ledger = _t(spark, tables_dir, "staging", "ledger")
    return S.import_diff_by_file(staging, ledger)


def price_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, fx, crypto = _t(spark, tables_dir, "staging", "fx_rates", "crypto_rates")
    return P.price_csv_rows(staging, fx, crypto).drop("created")


def commit_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, staging, fx, crypto = _t(spark, tables_dir, "ledger", "staging", "fx_rates", "crypto_rates")
    return M.commit_csv_import(ledger, staging, fx, crypto).select(*LEDGER_FIELDS)


def run_commit_csv_import(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Commit the staging inbox: write the new ledger, the rejects and an emptied staging table.

    Outputs go to ``out_dir``/ledger (partitioned by month), ``rejects`` and
    ``staging``.  Returns rows inserted, updated and rejected.
    """
    ledger, staging, fx, crypto = _t(spark, tables_dir, "ledger", "staging", "fx_rates", "crypto_rates")
    counts = Observation("commit")
    new_ledger = M.commit_csv_import(ledger, staging, fx, crypto).observe(
        counts, F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "updated").alias("updated"))
    write_ledger_by_month(new_ledger.drop("change"), f"{out_dir}/ledger")
    rejected = Observation("rejects")
    M.import_rejects(staging, fx, crypto).observe(rejected, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite").parquet(f"{out_dir}/rejects")
    empty_table(spark, "staging").write.mode("overwrite").parquet(f"{out_dir}/staging")
    return {"inserted": int(counts.get["inserted"]), "updated": int(counts.get["updated"]),
            "rejected": int(rejected.get["rows"])}


def import_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, updated, repeated and rejected per source file by a commit of the staging inbox."""
    staging, ledger, fx, crypto = _t(spark, tables_dir, "staging", "ledger", "fx_rates", "crypto_rates")
    return M.import_commit_report(staging, ledger, fx, crypto)


def ingest_staging_incrementally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental commit over the staging table as a stream and return the final ledger."""
    from kakeibo.streaming.jobs import ingest_staging_stream

    out = scratch_dir(spark, "ingest")
    ledger = ingest_staging_stream(spark, tables_dir, out, source_dir=tables_dir,
                                   initial_ledger=read_table(spark, tables_dir, "ledger"))
    return ledger.select(*LEDGER_FIELDS)


def normalize_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, entries, ledger, master = _t(spark, tables_dir, "staging", "entries", "ledger", "currency_master")
    raw = (
        staging.select(F.col("currency").alias("raw"))
        .unionByName(entries.select(F.col("currency").alias("raw")))
        .unionByName(ledger.select(F.col("currency").alias("raw")))
        .unionByName(master.select(F.col("code").alias("raw")))
        .distinct()
    )
    return raw.select("raw", *[normalize_currency(F.col("raw"), p).alias(f"{p}_code")
                               for p in ("universe", "csv", "manual")])


# --- manual entries ------------------------------------------------------------

def validate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    (entries,) = _t(spark, tables_dir, "entries")
    return E.validate_entries(entries).drop("received_at")


def price_manual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries, fx, crypto = _t(spark, tables_dir, "entries", "fx_rates", "crypto_rates")
    valid = E.validate_entries(entries).where(F.col("error").isNull())
    return E.price_entries(valid, fx, crypto).select("request_id", "item_no", "rate", "jpy_amount", "error")


def fingerprint_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries, fx, crypto = _t(spark, tables_dir, "entries", "fx_rates", "crypto_rates")
    return E.priced_entries(entries, fx, crypto).where(F.col("error").isNull()).select(
        "request_id", "item_no", "source_hash")


def insert_manual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries, ledger, fx, crypto = _t(spark, tables_dir, "entries", "ledger", "fx_rates", "crypto_rates")
    status, _ = M.insert_manual_entries(entries, ledger, fx, crypto)
    return status


def run_insert_manual_entries(spark: SparkSession, tables_dir: str, out_dir: str,
                              ledger_path: str | None = None) -> dict[str, int]:
    """Insert a batch of manual entries; write each entry's status and report the counts per status.

    With ``ledger_path`` (a month-partitioned ledger) entries are matched
    against that ledger and created rows are appended to it; running the same
    batch again finds them and creates nothing.  Without it the ledger table of
    ``tables_dir`` is used and created rows go to ``out_dir``/created.
    """
    entries, fx, crypto = _t(spark, tables_dir, "entries", "fx_rates", "crypto_rates")
    ledger = read_ledger_by_month(spark, ledger_path) if ledger_path else read_table(spark, tables_dir, "ledger")
    status, created = M.insert_manual_entries(entries, ledger, fx, crypto)
    status.write.mode("overwrite").parquet(f"{out_dir}/status")
    if ledger_path:
        add_to_ledger_by_month(created, ledger_path)
    else:
        created.write.mode("overwrite").parquet(f"{out_dir}/created")
    written = spark.read.parquet(f"{out_dir}/status")
    counts = written.groupBy("status").count().collect()
    return {r["status"]: int(r["count"]) for r in counts}


# --- ledger maintenance ----------------------------------------------------------

def patch_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    patches, ledger = _t(spark, tables_dir, "patches", "ledger")
    return M.apply_patches(ledger.select(*LEDGER_FIELDS), patches)


def patch_ledger_entries_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    patches, ledger = _t(spark, tables_dir, "patches", "ledger")
    return M.apply_patches(ledger.select(*LEDGER_FIELDS), patches, extended=True)


def run_patch_ledger(spark: SparkSession, tables_dir: str, out_dir: str, extended: bool = False) -> DataFrame:
    """Write the patched ledger (by month), load times included, and return the patch problems (unknown ids, empty patches)."""
    patches, ledger = _t(spark, tables_dir, "patches", "ledger")
    write_ledger_by_month(M.apply_patches(ledger, patches, extended), f"{out_dir}/ledger")
    return M.patch_report(patches, ledger, extended)


def replay_patch_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    patches, ledger = _t(spark, tables_dir, "patches", "ledger")
    return M.replay_patch_sequence(ledger, patches)


def replay_patch_sequence_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each patched ledger row with the patch that made it; the stored row is version 0."""
    versions = replay_patch_sequence(spark, tables_dir)
    return versions.select(
        "id", "version", "patch_id", F.when(F.col("version") > 0, F.col("applied")).alias("applied"), "trade_date",
        "account_name", "flow_type", "category2_name", "amount", "currency", "rate", "jpy_amount", "content", "memo",
        "segment")


def revalue_ledger(spark: SparkSession, tables_dir: str, recalc: bool = True) -> DataFrame:
    ledger, fx, crypto = _t(spark, tables_dir, "ledger", "fx_rates", "crypto_rates")
    return P.revalue(ledger.select(*LEDGER_FIELDS), fx, crypto, recalc).select(*LEDGER_FIELDS)


def revalue_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revaluation that only fills rows without a rate, leaving priced rows as stored."""
    return revalue_ledger(spark, tables_dir, recalc=False)


def run_revalue_ledger(spark: SparkSession, ledger_path: str, tables_dir: str, months: list[str] | None,
                       recalc: bool = True) -> int:
    """Revalue a month-partitioned ledger, all of it or only the given months.

    Only those months are read and rewritten.  Returns the number of rows whose
    values were replaced.
    """
    fx, crypto = _t(spark, tables_dir, "fx_rates", "crypto_rates")
    ledger = read_ledger_by_month(spark, ledger_path)
    starts = [dt.date.fromisoformat(f"{m}-01") for m in months] if months is not None else None
    if starts is not None:
        ledger = ledger.where(F.col("month_start").isin(starts))
    counts = Observation("revalue")
    out = P.revalue(ledger, fx, crypto, recalc).observe(counts, F.count_if("revalued").alias("changed"))
    write_ledger_by_month(out, ledger_path, starts)
    return int(counts.get["changed"])


def backfill_category(spark: SparkSession, tables_dir: str, month: str = "2025-07", flow: str = "OUT",
                      category_id: int = 3) -> DataFrame:
    (ledger,) = _t(spark, tables_dir, "ledger")
    return M.backfill_category(ledger, month, flow, category_id).select("id", "category_id")


def run_backfill_category(spark: SparkSession, ledger_path: str, month: str, flow: str, category_id: int) -> int:
    """Set a category on a month-partitioned ledger's uncategorised rows of one month and flow.

    Only that month is read and rewritten.  Returns the rows changed.
    """
    start, _ = month_bounds(month)
    part = read_ledger_by_month(spark, ledger_path).where(F.col("month_start") == F.lit(start))
    changed = Observation("backfill")
    hit = (F.col("flow_type") == flow) & F.col("category_id").isNull()
    updated = M.backfill_category(part.observe(changed, F.count_if(hit).alias("n")), month, flow, category_id)
    write_ledger_by_month(updated, ledger_path, [start])
    return int(changed.get["n"])


def with_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, categories = _t(spark, tables_dir, "ledger", "categories")
    return M.with_category_names(ledger, categories).select("id", "category_id", "category_label")


def rewrite_ledger_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger partitioned by trade month to the scratch folder and read it back typed."""
    (ledger,) = _t(spark, tables_dir, "ledger")
    path = scratch_dir(spark, "ledger-by-month")
    write_ledger_by_month(ledger, path)
    return read_ledger_by_month(spark, path).select(*LEDGER_FIELDS, "month_start")


def duplicate_transactions_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _t(spark, tables_dir, "ledger")
    return M.duplicate_transactions(ledger)


def ledger_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    (ledger,) = _t(spark, tables_dir, "ledger")
    return M.snapshot_as_of(ledger, as_of).select(*LEDGER_FIELDS)


def rate_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, fx, crypto = _t(spark, tables_dir, "ledger", "fx_rates", "crypto_rates")
    return P.rate_missing_report(ledger, fx, crypto)


def revaluation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, fx, crypto = _t(spark, tables_dir, "ledger", "fx_rates", "crypto_rates")
    return P.revaluation_impact(ledger.select(*LEDGER_FIELDS), fx, crypto)
