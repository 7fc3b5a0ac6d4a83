"""Connected components of chains and hubs."""

from pyspark.sql import functions as F

from gamelake.operators import components
from gamelake.operators.components import connected_components
from gamelake.session import cut_lineage


def test_long_chain_hub_and_odd_edges(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1001, 1400).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(5000, 5000), (None, 7), (1, 0), (1, 0)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain.union(hub).union(odd)).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1400)}, 5000: 5000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_stars_take_no_further_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(df) or cut_lineage(df))
    stars = spark.range(1, 100).select((F.col("id") % 7).alias("a"), (F.col("id") + 7).alias("b"))
    found = {r["node"]: r["component"] for r in connected_components(stars).collect()}
    assert found == {**{i: i for i in range(7)}, **{i + 7: i % 7 for i in range(1, 100)}}
    # The edges, and the smallest neighbour of each node.
    assert len(written) == 2
