"""Dimension lookups.

Each lookup is a plain left join, and Spark makes the size-checked choice:
it broadcasts a dimension whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (checked again on runtime sizes by
adaptive execution), and otherwise sort-merge joins it.  The item and rune
catalogs are a few hundred rows, so every lookup becomes a broadcast hash join
inside the probe side's stage; a dimension that grew with the data would
never be forced onto every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_names(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    lookups: dict[str, Column],
) -> DataFrame:
    """Left-join ``dim`` once per entry of ``lookups``.

    ``lookups`` maps an output column name to the id expression to look up;
    each output holds ``dim[value]`` for that id (NULL when absent).  ``dim``
    must be unique on ``key``.
    """
    small = dim.select(key, value)
    out = df
    for i, (name, id_expr) in enumerate(lookups.items()):
        k, v = f"_lk{i}", f"_lv{i}"
        side = small.select(F.col(key).alias(k), F.col(value).alias(v))
        out = out.withColumn(f"_id{i}", id_expr).join(side, F.col(f"_id{i}") == F.col(k), "left")
        out = out.withColumnRenamed(v, name).drop(k, f"_id{i}")
    return out
