"""Spark session set-up and shared storage locations.

All match times are UTC wall-clock values, so the session time zone is
pinned to UTC.  Column functions do not rely on it (they convert from the
session zone explicitly), but writers and readers of ``TIMESTAMP`` columns do.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects; applied by :func:`get_session`.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables bucketed by match_id join on (match_id, champion) without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "gamelake", **conf: str) -> SparkSession:
    """Return the active session, or build one with the job defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext).  Only when neither is set, a ``_checkpoints``
    folder under the warehouse directory is used: the warehouse is where the
    cluster keeps managed tables, so it is shared storage, not a local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder.

    Used after the JSON parse and after the per-match choice, so that the
    branches reading them (outcomes, five tables) do not recompute them.  The
    table lives on the cluster's shared storage, so it survives the loss of
    any executor.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    path = os.path.join(root, f"gamelake-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name for job output that must outlive one stage.

    Placed under the shared checkpoint folder when the cluster names one,
    else under the warehouse directory.
    """
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
