"""Intermediate tables in the session's shared folder, and column names that do not clash."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kakeibo.session import scratch_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    The copy cuts the lineage, survives lost executors, and gives Spark real
    file sizes, so that it broadcasts the table only while it is small.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which users size to their data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
