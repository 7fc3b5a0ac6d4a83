"""Distributed positions and running aggregates against brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gamelake.operators.ordering import group_positions, running_agg, running_max_before


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    # One group holds about a third of the rows.
    groups = ["hot"] * (n // 3) + [f"g{rnd.randrange(20)}" for _ in range(n - n // 3)]
    return [(g, i, rnd.randrange(50), rnd.choice([None, rnd.randrange(100)])) for i, g in enumerate(groups)]


def test_group_positions_match_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, t long, v long")
    got = df.transform(lambda d: group_positions(d, ["g"], ["t", "id"], "pos", partitions=7)).toPandas()
    want = pd.DataFrame(rows, columns=["g", "id", "t", "v"]).sort_values(["g", "t", "id"])
    want["pos"] = want.groupby("g").cumcount() + 1
    merged = got.merge(want, on="id", suffixes=("", "_w"))
    assert len(merged) == len(rows)
    assert (merged["pos"] == merged["pos_w"]).all()


def test_running_agg_match_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, t long, v long")
    pdf = pd.DataFrame(rows, columns=["g", "id", "t", "v"]).sort_values(["g", "t", "id"])
    mx, prev_mx, sm = [], [], []
    state = {}
    for g, v in zip(pdf["g"], pdf["v"]):
        m, s = state.get(g, (None, 0))
        prev_mx.append(m)
        if v == v and v is not None:
            m = v if m is None else max(m, v)
            s += v
        state[g] = (m, s)
        mx.append(m)
        sm.append(s)
    pdf["mx"], pdf["prev_mx"], pdf["sm"] = mx, prev_mx, sm
    pdf = pdf.astype({"mx": "float64", "prev_mx": "float64", "sm": "float64"})
    mx = running_agg(df, ["g"], ["t", "id"], "v", "max", "mx", partitions=5)
    prev = running_agg(mx, ["g"], ["t", "id"], "v", "max", "prev_mx", inclusive=False, partitions=5)
    sm = running_agg(prev, ["g"], ["t", "id"], "v", "sum", "sm", partitions=5).toPandas()
    merged = sm.merge(pdf, on="id", suffixes=("", "_w"))
    for c in ["mx", "prev_mx", "sm"]:
        a, b = merged[c], merged[f"{c}_w"]
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_running_max_before_excludes_equal_keys(spark):
    df = spark.createDataFrame([(1, 10), (1, 50), (2, 5), (3, 7), (3, 1)], "k long, v long")
    got = sorted(tuple(r) for r in running_max_before(df, "k", "v", "m").collect())
    assert got == [(1, 10, None), (1, 50, None), (2, 5, 50), (3, 1, 50), (3, 7, 50)]


@pytest.mark.parametrize("partitions", [8, 200])
def test_many_rows_keep_their_positions(spark, partitions):
    """More rows than range sampling reads in full, with a column that only one branch needs."""
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("t"), "id", F.repeat(F.lit("x"), 40).alias("extra"),
    )
    plain = F.row_number().over(Window.partitionBy("g").orderBy("t", "id"))
    got = group_positions(df, ["g"], ["t", "id"], "pos", partitions=partitions).withColumn("want", plain)
    assert got.agg(F.count("extra"), F.count_if(F.col("pos") != F.col("want"))).first()[:] == (300_000, 0)
    summed = running_agg(df.withColumn("one", F.lit(1)), ["g"], ["t", "id"], "one", "sum", "pos", partitions=partitions)
    assert summed.withColumn("want", plain).agg(F.count("extra"), F.count_if(F.col("pos") != F.col("want"))).first()[:] == (300_000, 0)
