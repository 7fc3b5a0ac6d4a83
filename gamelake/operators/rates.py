"""Win-rate style aggregates.

All are single ``groupBy`` aggregates built from counts, so Spark combines
partial counts map-side before the shuffle: a popular champion or a very
active player is pre-aggregated in every task and never gathered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import rate


def win_counts(win: Column | str = "win") -> list[Column]:
    """``games`` (non-NULL results) and ``wins`` (true results)."""
    w = F.col(win) if isinstance(win, str) else win
    return [F.count(w).alias("games"), F.count_if(w).alias("wins")]


def win_rates(df: DataFrame, keys: list[str], win: str = "win") -> DataFrame:
    """``*keys, games, wins, win_rate`` (0-1 scale, NULL when ``games`` is 0)."""
    return (
        df.groupBy(*keys)
        .agg(*win_counts(win))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )


def win_rate_pct(df: DataFrame, keys: list[str], win: str = "win") -> DataFrame:
    """``*keys, games, wins, win_rate_pct`` on a 0-100 scale, unrounded."""
    return (
        df.groupBy(*keys)
        .agg(*win_counts(win))
        .withColumn("win_rate_pct", rate(F.col("wins") * F.lit(100), F.col("games")))
    )
