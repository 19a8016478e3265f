"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library relies on.  Adaptive execution re-plans joins at run
# time: it turns a sort-merge join into a broadcast join only once the real
# size of a side is known to be small, and splits skewed join partitions (hot
# terms such as "the" would otherwise land in one task).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "lexis", **conf) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session may fall
    back to a fresh private folder, because on a cluster a machine-local path
    is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir cannot be changed once the session runs; the
    # checkpoint folder of the context is the one setting left to use.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexis-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder, unique to this run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where a result feeds several later steps (split examples, fitted
    model tables): later plans scan the stored columns instead of repeating
    the work (and only the columns they need), and a lost executor does not
    force recomputation from the source.  Unlike an RDD checkpoint, this
    computes the rows once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Largest table the library hands to a broadcast join: class lists, cluster
# centres and lookup tables stay far below it.
BROADCAST_MAX_ROWS = 200_000


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only once it is known to hold at most max_rows.

    The check reads at most max_rows + 1 rows.  A larger table is returned
    unmarked, so the join stays a shuffle join planned by adaptive execution.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
