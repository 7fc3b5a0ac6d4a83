"""Approximate nearest neighbours by inner product, with a permutation index.

A vector is represented by its nearest pivots in order.  Index rows are dealt
into blocks; a block posts each row in the inverted files of its pivots.  A
query walks the files of its own pivots, which adds up how far the two orders
agree (the footrule distance of the two lists), and the closest share of the
block is ranked again by the exact inner product.  Index rows and pivots get one
more component that makes them all equally long, and queries a zero there: that
leaves the inner products as they are and makes the nearest direction the largest one.

Equal vectors are searched once: a class of them carries its smallest ids, as
many as a result can use, so any share of the rows may hold one vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import stored

PIVOTS = 512
#: Nearest pivots that represent a vector.
LISTED = 64
#: Part of each block that is ranked again exactly, and its least number of rows.
SHARE, LEAST = 0.15, 1000
INDEX_BLOCK, QUERY_BLOCK = 8192, 2048


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """The numbers of the ``listed`` nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


def _widened(vectors: np.ndarray, square: float) -> np.ndarray:
    """``vectors`` with a last component that brings each squared length up to ``square``."""
    rest = square - np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))[:, None]])


def search_block(
    queries: np.ndarray, rows: np.ndarray, pivots: np.ndarray, listed: int = LISTED, share: float = SHARE, least: int = LEAST
) -> list[np.ndarray]:
    """For each query the row numbers whose pivot order is closest to its own."""
    listed = min(listed, len(pivots))
    keep = max(least, int(len(rows) * share))
    if keep >= len(rows):
        return [np.arange(len(rows))] * len(queries)
    longest = max(np.einsum("ij,ij->i", v, v).max() for v in (rows, pivots))
    rows, pivots = _widened(rows, longest), _widened(pivots, longest)
    queries = np.hstack([queries, np.zeros((len(queries), 1))])
    order = nearest_pivots(rows, pivots, listed)
    by_pivot = np.argsort(order, axis=None, kind="stable")
    starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    posted, place = by_pivot // listed, by_pivot % listed
    found = []
    for own in nearest_pivots(queries, pivots, listed):
        lists = [slice(starts[p], starts[p + 1]) for p in own]
        # A shared pivot lowers the footrule distance by this much against an absent one.
        gain = np.concatenate([listed - np.abs(place[s] - i) for i, s in enumerate(lists)])
        score = np.bincount(np.concatenate([posted[s] for s in lists]), weights=gain, minlength=len(rows))
        found.append(np.argpartition(-score, keep)[:keep])
    return found


def _searcher(pivots, k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            q, x = (np.stack(f["vector"].to_numpy()).astype(np.float64) for f in (queries, rows))
            ids, members = rows["first_id"].to_numpy(), rows["members"].to_numpy()
            for own, vector, near in zip(queries["class"].to_numpy(), q, search_block(q, x, pivots.value)):
                scores = x[near] @ vector
                best = np.lexsort((ids[near], -scores))[:k]
                flat = [(own, int(i), float(scores[b])) for b in best for i in members[near[b]]]
                out += sorted(flat, key=lambda r: (-r[2], r[1]))[:k]
        return pd.DataFrame(out, columns=["class", "vec_id", "score"]).astype({"class": "int64", "vec_id": "int64", "score": "float64"})

    return search


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("class"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: ``query_id, rank, vec_id, score``.

    ``queries`` are rows of the same form; a row is no neighbour of its own id.
    Nearest is the largest inner product in double precision, ties go to the
    smaller id.  Null and zero vectors, and ones with null or non-finite
    components, take no part, nor do vectors of another length than most.
    Repeated rows count once.  Other columns are ignored; an empty table gives no rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"
        return own.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite)

    usable = clean(vectors)
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable, asked = (d.where(F.size("vector") == (width["n"] if width else 0)).distinct() for d in (usable, clean(queries)))

    # The limit is applied before the shuffle too, so a common vector stays small.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    classes = stored(
        kept.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
        .select(F.monotonically_increasing_id().alias("class"), "vector", "members", F.col("members")[0].alias("first_id")),
        "vector-classes",
    )
    asked = stored(asked.join(classes.select("class", "vector"), "vector").select("class", F.col("vec_id").alias("query_id")), "vector-queries")
    pivots = [r["vector"] for r in classes.orderBy(F.xxhash64("first_id"), "first_id").limit(PIVOTS).select("vector").collect()]
    pivots = vectors.sparkSession.sparkContext.broadcast(np.array(pivots, dtype=np.float64))

    wanted = stored(classes.join(asked.select("class").distinct(), "class").select("class", "vector"), "asked-vectors")
    blocks, parts = -(-max(classes.count(), 1) // INDEX_BLOCK), -(-max(wanted.count(), 1) // QUERY_BLOCK)
    left = wanted.withColumn("part", _one_of(parts)).withColumn("block", _each_of(blocks))
    right = classes.withColumn("block", _one_of(blocks)).withColumn("part", _each_of(parts))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(
        _searcher(pivots, k + 1), "class long, vec_id long, score double"
    )
    nearest = Window.partitionBy("class").orderBy(F.desc("score"), "vec_id")
    merged = stored(found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place"), "vector-neighbours")
    ranked = Window.partitionBy("query_id", "class").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(merged, "class").where("query_id <> vec_id").withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
