"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are compared without white space.  A text's radix key is its length
followed by its characters.  Each level takes the next piece of the key,
splits every group by it, and keeps only groups that still hold two or more
texts.  A text leaves as soon as it is alone, so most of a corpus leaves at the
first level; groups whose characters are used up hold equal texts.  Pieces are
compared as they are: equality rests on no digest.

Groups are counted with map-side combining and rows learn their next group by
a join that adaptive execution can split, so a group may hold any share of the
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import stored

#: The white space that comparison ignores: space and the characters 0x09 to 0x0D.
WHITE_SPACE = " \t\n\x0b\x0c\r"

FIRST_PIECE = 48
GROWTH = 16


def without_space(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most characters in its original text
    stays, then the smallest id.  Null and empty texts, and texts of white
    space alone, are equal to each other.  Rows that repeat both id and text are
    separate rows of one group, of which one stays.  Other columns are
    ignored.  An empty table gives no rows.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        without_space(text).alias("rest"),
    ).withColumn("size", F.length("rest"))

    # Level 0 also settles every text that is alone, so its join keeps all rows.
    digest = F.sha2(F.col("rest").cast("binary"), 256).alias("text_sha256")
    piece = F.substring("rest", 1, FIRST_PIECE)
    groups = _shared_groups(rows.select("size", piece.alias("piece")), ["size", "piece"])
    placed = rows.withColumn("piece", piece).join(groups, ["size", "piece"], "left")
    placed = stored(
        placed.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "size", "group", digest,
            F.when(F.col("group").isNotNull(), F.expr(f"substring(rest, {FIRST_PIECE + 1})")).alias("rest"),
        ),
        "radix-level",
    )
    alone = placed.where(F.col("group").isNull())
    open_rows = placed.where(F.col("group").isNotNull())
    settled = []
    done, step = FIRST_PIECE, FIRST_PIECE * GROWTH
    while True:
        settled.append(open_rows.where(F.col("size") <= done).drop("rest"))
        going = open_rows.where(F.col("size") > done)
        if going.isEmpty():
            break
        piece = F.substring("rest", 1, step)
        groups = _shared_groups(going.select(F.col("group").alias("above"), piece.alias("piece")), ["above", "piece"])
        going = going.withColumnRenamed("group", "above").withColumn("piece", piece)
        placed = stored(
            going.join(groups, ["above", "piece"], "left").select(
                "row", "doc_id", "n_chars", "size", "group", "text_sha256",
                F.when(F.col("group").isNotNull(), F.expr(f"substring(rest, {step + 1})")).alias("rest"),
            ),
            "radix-level",
        )
        alone = alone.unionByName(placed.where(F.col("group").isNull()))
        open_rows = placed.where(F.col("group").isNotNull())
        done, step = done + step, step * GROWTH

    order = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row"))
    # Group numbers are unique within a level only; the level completes them.
    equal = None
    for level, part in enumerate(settled):
        part = part.withColumn("level", F.lit(level))
        equal = part if equal is None else equal.unionByName(part)
    keepers = stored(
        equal.groupBy("level", "group").agg(
            F.max(order).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "radix-keepers",
    )
    copies = equal.join(keepers, ["level", "group"]).select(
        "doc_id",
        (-F.col("best.minus_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.minus_row")).alias("kept"),
        "text_sha256",
    )
    single = alone.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return single.unionByName(copies)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    found = stored(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    versions = found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("n"))
    digest = F.sha2(without_space(F.col(text_col)).cast("binary"), 256)
    own = [F.col(id_col).cast("long").eqNullSafe(F.col("gone_id")), digest == F.col("gone_text")]

    def named(rows: DataFrame) -> DataFrame:
        return stored(rows.select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text")), "versions")

    repeated = named(versions.where("stays AND n > 1"))
    gone = named(versions.where("NOT stays OR n > 1"))
    # Grows with the corpus: one plan at every size, never a broadcast.
    left = docs.join(gone.hint("merge"), own, "left_anti")
    if repeated.isEmpty():
        return left
    # Of rows that repeat id and text one stays: the longest original.
    copies = docs.join(repeated, own, "left_semi").withColumn("_digest", digest)
    best = copies.groupBy(id_col, "_digest").agg(F.max_by(F.struct(*docs.columns), F.length(text_col)).alias("row"))
    best = best.select(F.coalesce("row", F.struct(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])).alias("row"), F.col(id_col).alias("_id"))
    return left.unionByName(best.select("row.*", "_id").withColumn(id_col, F.col("_id")).drop("_id"))


def _shared_groups(pieces: DataFrame, key: list[str]) -> DataFrame:
    """Number the keys that two or more rows share."""
    counts = pieces.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    numbered = stored(counts.select(*key, F.monotonically_increasing_id().alias("group")), "radix-groups")
    # The table grows with the corpus: one plan at every size, never a broadcast.
    return numbered.hint("merge")
