"""Spark session settings the engine is tuned for, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects.  ANSI mode stays on; dirty input goes through
# try_cast / try_to_date instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpointed intermediates are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "kakeibo", **conf: str) -> SparkSession:
    """A session with the recommended settings (extra ``conf`` wins).

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session with neither set gets a machine-local temporary
    folder, which then also becomes its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="kakeibo-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/kakeibo/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for intermediates that a plan reads several times (accepted import
    rows, refreshed rate tables): they are computed once, their lineage is
    cut, and a lost executor re-reads the copy instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch folder and read it from there.

    Unlike a checkpoint, the copy has a file size, by which Spark decides
    whether to broadcast it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
