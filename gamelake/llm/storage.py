"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelake.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The table survives the loss of any executor, is computed once, and gives
    the planner real sizes to choose joins by.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession, rows: int = 1000, size: str = "16m") -> None:
    """Send texts to Python workers in batches of ``rows`` and ``size``, unless the session sets numbers of its own.

    Spark's default of 10,000 rows suits numbers; that many texts take hundreds
    of megabytes on both sides of the exchange, and so do a few rows that each hold many texts.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, str(rows))
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)
