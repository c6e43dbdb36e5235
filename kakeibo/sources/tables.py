"""Typed scans and writes of the engine's tables.

A table directory holds one Parquet dataset per table, ``<dir>/<name>.parquet``
(a file or a folder of files).  Reads always apply the declared schema, so a
missing optional column reads as NULL instead of changing the plan.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kakeibo.functions.dates import month_start
from kakeibo.functions.ledger import ACCOUNT_SUMS, account_sums
from kakeibo.sources.schemas import LEDGER_FIELDS, SCHEMAS
from kakeibo.sources.versions import current_version, publish, read_present, read_version


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """Scan one table, or None when the folder has no such table."""
    return read_present(spark, table_path(tables_dir, name), SCHEMAS[name])


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table stored at an explicit path with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet (a new directory; never over a path the plan reads)."""
    df.write.mode(mode).parquet(path)


def write_report_json(report: DataFrame, path: str) -> None:
    """Write a report as JSON lines (one object per row) for consumers outside Spark."""
    report.write.mode("overwrite").json(path)


def with_month_start(ledger: DataFrame) -> DataFrame:
    """Ledger columns (and the load time ``created`` when present) plus ``month_start``, the trade month."""
    kept = [*LEDGER_FIELDS, "created"] if "created" in ledger.columns else LEDGER_FIELDS
    return ledger.select(*kept, month_start(F.col("trade_date")).alias("month_start"))


#: The partition that holds the rows without a trade date.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


#: Folder beside the months that holds their sums per account and segment.
SUMS = "_sums"


def _ledger_schema() -> StructType:
    return StructType([*SCHEMAS["ledger"].fields, StructField("month_start", DateType(), True)])


def _write_months(rows: DataFrame, path: str) -> list[tuple[str, str]]:
    """Write ledger rows by month to a new folder; return (month, folder) of each month written.

    The rebalance hint clusters rows by month, so each month is written as
    few files, while adaptive execution splits a month too large for one task
    and merges small ones; no single task has to write a whole hot month.
    """
    folder = f"commit={uuid.uuid4().hex}"
    with_month_start(rows).hint("rebalance", "month_start").write.partitionBy("month_start").parquet(f"{path}/{folder}")
    written = rows.sparkSession.read.schema(_ledger_schema()).parquet(f"{path}/{folder}")
    account_sums(written, "month_start").write.partitionBy("month_start").parquet(f"{path}/{SUMS}/{folder}")
    return [(month, folder) for month in sorted({re.search(r"/month_start=([^/]+)/", f)[1] for f in written.inputFiles()})]


def write_ledger_by_month(ledger: DataFrame, path: str, months: list[dt.date | None] | None = None) -> None:
    """Make ``ledger`` the content of the month-partitioned ledger at ``path``, or of the given months of it.

    Months given but not in ``ledger`` are empty afterwards (None is the month
    of rows without a date).  ``ledger`` may be read from ``path`` itself.  The
    new months become visible together, when all are written.
    """
    spark = ledger.sparkSession
    before = current_version(spark, path)
    written = _write_months(ledger, path)
    if months is not None:
        replaced = {UNDATED if m is None else m.isoformat() for m in months}
        if extra := {month for month, _ in written} - replaced:
            raise ValueError(f"rows of months that are not replaced: {sorted(extra)}")
        written += [(month, folder) for month, folder in before.parts if month not in replaced]
    publish(spark, path, before, written)


def add_to_ledger_by_month(rows: DataFrame, path: str) -> None:
    """Add rows to the month-partitioned ledger at ``path`` without rewriting their months."""
    before = current_version(rows.sparkSession, path)
    publish(rows.sparkSession, path, before, before.parts + _write_months(rows, path))


def read_account_sums(spark: SparkSession, path: str) -> DataFrame:
    """``account_sums`` of every month of a month-partitioned ledger, current with its rows, without reading those.

    Each write of a month leaves its sums beside it, found by the same record,
    so no change to the ledger can pass them by.
    """
    current = [f"{folder} {month}" for month, folder in current_version(spark, path).parts]
    sums = read_present(spark, f"{path}/{SUMS}", f"{ACCOUNT_SUMS}, month_start date, commit string")
    if sums is None:
        raise FileNotFoundError(f"no month-partitioned ledger at {path}")
    folder = F.concat(F.lit("commit="), F.col("commit"), F.lit(" "), F.col("month_start").cast("string"))
    return sums.where(folder.isin(current)).drop("commit")


def read_ledger_by_month(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The content of a month-partitioned ledger, now or after its ``version``-th change, with ``month_start``."""
    version = current_version(spark, path) if version is None else read_version(spark, path, version)
    if not version.number:
        raise FileNotFoundError(f"no month-partitioned ledger at {path}")
    if not version.parts:
        return spark.createDataFrame([], _ledger_schema())
    folders = [f"{path}/{folder}/month_start={month}" for month, folder in version.parts]
    return spark.read.schema(_ledger_schema()).option("basePath", path).parquet(*folders).drop("commit")
