"""Closing the books: every correction, upload, entry and rate in one run, published only when all of it succeeded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.operators import merges as M
from kakeibo.operators import pricing as P
from kakeibo.operators import rates as R
from kakeibo.operators import reports
from kakeibo.session import stored
from kakeibo.sources.schemas import SCHEMAS
from kakeibo.sources.tables import empty_table, read_table
from kakeibo.sources.uploads import conform_uploads
from kakeibo.sources.versions import current_version, publish

INPUTS = ("ledger", "patches", "upload_records", "staging", "entries", "fx_quotes", "crypto_ticks", "fx_rates", "crypto_rates")


def closed_books(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Patch the ledger, commit uploads and entries to it, renew the rates, and revalue it.

    ``tables`` holds the ``INPUTS``.  Returns the new ``ledger``, ``fx_rates``,
    ``crypto_rates`` and (emptied) ``staging``, and three lists of what was
    left out, with reasons: ``rejected_uploads``, ``rejected_entries`` and
    ``rejected_patches``.
    """
    uploads = conform_uploads(tables["upload_records"], keep=("uploaded_at",)).withColumnRenamed("uploaded_at", "created")
    staging = tables["staging"].unionByName(uploads)
    fx = stored(R.peg_stablecoins(R.upsert_fx_rates(tables["fx_rates"], tables["fx_quotes"])), "fx-rates")
    crypto = stored(R.upsert_crypto_rates(tables["crypto_rates"], tables["crypto_ticks"]), "crypto-rates")
    patched = M.apply_patches(tables["ledger"], tables["patches"])
    # Written once: the entries are matched with it, numbered after it, and added to it.
    committed = stored(M.commit_csv_import(patched, staging, fx, crypto).drop("change"), "committed-ledger")
    entries, created = M.insert_manual_entries(tables["entries"], committed, fx, crypto)
    ledger = P.revalue(committed.unionByName(created), fx, crypto).drop("revalued")
    return {
        "ledger": ledger, "fx_rates": fx, "crypto_rates": crypto, "staging": empty_table(ledger.sparkSession, "staging"),
        "rejected_uploads": M.import_rejects(staging, fx, crypto),
        "rejected_entries": entries.where("status = 'rejected'").select("request_id", "item_no", "error"),
        "rejected_patches": M.patch_report(tables["patches"], tables["ledger"]),
    }


def close_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net flow of each month and view after closing the books."""
    closed = closed_books({name: read_table(spark, tables_dir, name) for name in INPUTS})
    return reports.net_flows_by_month(closed["ledger"])


def run_close_books(spark: SparkSession, tables_dir: str, books_dir: str) -> DataFrame:
    """Close the books of ``tables_dir`` into ``books_dir``; return the net flow of each month and view.

    All new tables are written first and become current together, so a run
    that fails leaves the books of the last successful one (``read_books``).
    """
    before = current_version(spark, books_dir)
    folder = f"closing={uuid.uuid4().hex}"
    closed = closed_books({name: read_table(spark, tables_dir, name) for name in INPUTS})
    for name, table in closed.items():
        table.write.parquet(f"{books_dir}/{folder}/{name}")
    publish(spark, books_dir, before, [(name, f"{folder}/{name}") for name in closed])
    return reports.net_flows_by_month(read_books(spark, books_dir, "ledger"))


def read_books(spark: SparkSession, books_dir: str, name: str) -> DataFrame:
    """A table of the last successful closing."""
    parts = dict(current_version(spark, books_dir).parts)
    if name not in parts:
        raise FileNotFoundError(f"no closed table {name} in {books_dir}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{books_dir}/{parts[name]}")
