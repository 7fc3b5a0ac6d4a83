"""Intermediate tables."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gamelake.session import cut_lineage


def test_intermediate_tables_keep_their_rows_in_compact_files(spark):
    kept = cut_lineage(spark.range(1000).select("id", F.md5(F.col("id").cast("string")).alias("text")))
    assert kept.count() == kept.distinct().count() == 1000
    files = [f.removeprefix("file://") for f in kept.inputFiles()]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(1).compression for f in files} == {"ZSTD"}
