"""Row positions within groups without gathering a group in one task.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a
group to one task; a single very active player or popular champion would
then be sorted by one core.  :func:`group_positions` instead range-partitions
on ``(group, order)`` so a hot group spreads over many partitions, numbers
rows locally, and adds the count of the group's rows in earlier partitions
(a small ``(partition, group)`` count table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.session import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def group_positions(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``.

    ``order`` must make rows of a group unique (ties would be numbered in
    an arbitrary order).
    """
    n = partitions or _partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group, *order]]
    # Stored once: range bounds are sampled, so two evaluations could deal rows differently.
    ranged = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_part", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = ranged.join(offsets, cond)
    return joined.withColumn(name, F.col("_before") + (F.col("_row") - F.col("_first")) + 1).drop(
        "_part", "_row", "_first", "_before", "_o_part", *[f"_o_{g}" for g in group]
    )


def running_agg(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column | str,
    how: str,
    name: str,
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the running ``max`` or ``sum`` of ``value`` within ``group``.

    Rows are taken in ``order`` (unique within a group); ``inclusive`` counts
    the row itself, otherwise only earlier rows (NULL / 0 when there are
    none).  The data is range-partitioned on ``(group, order)``; each
    partition computes local running values and takes a carry from the
    group's totals in earlier partitions, so no group is gathered in one task.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    n = partitions or _partitions(df)
    val = F.col(value) if isinstance(value, str) else value
    # Stored once, for the same reason as in group_positions.
    ranged = cut_lineage(
        df.withColumn("_val", val)
        .repartitionByRange(n, *[F.col(c) for c in [*group, *order]])
        .withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part", *group).agg(agg("_val").alias("_tot"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col("_part").alias("_c_part"),
        *[F.col(g).alias(f"_c_{g}") for g in group],
        agg("_tot").over(earlier).alias("_carry"),
    )
    end = 0 if inclusive else -1
    local_w = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumn("_local", agg("_val").over(local_w))
    cond = [F.col("_part") == F.col("_c_part")] + [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in group]
    joined = local.join(carry, cond, "left")
    if how == "max":
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    else:
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(name, combined).drop(
        "_val", "_part", "_local", "_carry", "_c_part", *[f"_c_{g}" for g in group]
    )


def running_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows with a strictly smaller ``order``.

    Rows sharing an ``order`` value never see each other; they are reduced
    to one row per distinct ``order`` first.
    """
    per_key = df.groupBy(order).agg(F.max(value).alias("_m"))
    marks = running_agg(per_key, [], [order], "_m", "max", name, inclusive=False).select(order, name)
    return df.join(marks, order)
