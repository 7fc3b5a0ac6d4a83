"""Per-slot item win rates and the picks read from them.

The six build slots are unpivoted into one ``(slot, item)`` column pair, so a
single aggregate covers all slots (one shuffle instead of one per slot).
Ranking windows are partitioned by ``(group, slot)`` and only ever see the
already aggregated items of that group, which the item catalog bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions import rate

#: Build slots the reports read (``item1..item6``; 7 is the trinket).
SLOTS = range(1, 7)


def slot_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, slot, item, win`` for slots 1-6, dropping NULL items and results."""
    stacked = rows.select(
        *keys,
        "win",
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"item{s}").alias("item")) for s in SLOTS])).alias("si"),
    )
    return stacked.select(*keys, F.col("si.slot").alias("slot"), F.col("si.item").alias("item"), "win").where(
        F.col("item").isNotNull() & F.col("win").isNotNull()
    )


def item_slot_rates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, slot, item, games, wins, win_rate`` (0-1 scale)."""
    return (
        slot_rows(rows, keys)
        .groupBy(*keys, "slot", "item")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )


def rank_items(rates: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``: 1-based by ``win_rate`` descending, then item name, never shared."""
    w = Window.partitionBy(*keys, "slot").orderBy(F.col("win_rate").desc(), F.col("item"))
    return rates.withColumn("rank", F.row_number().over(w))


def top_items(rates: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """The first ``k`` ranked items of each group and slot (planned as a window group limit)."""
    return rank_items(rates, keys).where(F.col("rank") <= k)


def best_items(rates: DataFrame, keys: list[str]) -> DataFrame:
    """The top item of each group and slot, by aggregate rather than a window."""
    best = rates.groupBy(*keys, "slot").agg(
        F.min_by(
            F.struct("item", "win_rate", "games"),
            F.struct((-F.col("win_rate")).alias("neg_rate"), F.col("item")),
        ).alias("b")
    )
    return best.select(*keys, "slot", "b.item", "b.win_rate", "b.games")
