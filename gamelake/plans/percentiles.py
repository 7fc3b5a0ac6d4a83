"""How good is each tracked player for their position?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions import game_mode, total_cs
from gamelake.operators.normalize import seats
from gamelake.operators.ordering import running_agg
from gamelake.plans.load import LOADED_TABLES_SQL, MatchLoad

#: Mean percentiles of tracked players among everybody in their position, in SQL.
PLAYER_PERCENTILES_SQL = LOADED_TABLES_SQL + """,
field AS (
    SELECT pa.match_id, pa.pos, pa.p.teamPosition AS position,
        (coalesce(pa.p.totalMinionsKilled, 0) + coalesce(pa.p.neutralMinionsKilled, 0)) / m.game_duration AS cs,
        coalesce(pa.p.goldEarned, 0) / m.game_duration AS gold,
        coalesce(pa.p.totalDamageDealtToChampions, 0) / m.game_duration AS damage,
        coalesce(pa.p.visionScore, 0) / m.game_duration AS vision
    FROM parts pa JOIN matches m USING (match_id)
    WHERE m.game_mode = 'Ranked' AND m.game_duration > 600 AND pa.p.teamPosition <> ''
),
placed AS (
    SELECT match_id, pos, position, count(*) OVER (PARTITION BY position) AS n,
        rank() OVER (PARTITION BY position ORDER BY cs) - 1 + count(*) OVER (PARTITION BY position, cs) / 2 AS cs,
        rank() OVER (PARTITION BY position ORDER BY gold) - 1 + count(*) OVER (PARTITION BY position, gold) / 2 AS gold,
        rank() OVER (PARTITION BY position ORDER BY damage) - 1 + count(*) OVER (PARTITION BY position, damage) / 2 AS damage,
        rank() OVER (PARTITION BY position ORDER BY vision) - 1 + count(*) OVER (PARTITION BY position, vision) / 2 AS vision
    FROM field
)
SELECT ft.username, f.position, count(*) AS games, avg(100 * f.cs / f.n) AS cs_pct, avg(100 * f.gold / f.n) AS gold_pct,
    avg(100 * f.damage / f.n) AS damage_pct, avg(100 * f.vision / f.n) AS vision_pct
FROM first_tracked ft JOIN placed f ON f.match_id = ft.match_id AND f.pos = ft.pos
WHERE ft.user_rank = 1 GROUP BY ft.username, f.position
"""


def player_percentiles(docs: DataFrame, min_duration: int = 600) -> DataFrame:
    """Mean percentiles of each tracked player's ranked games among all players of the same position.

    Farming, gold, damage and vision are compared per second of play, in games longer than
    ``min_duration`` seconds; equal values share the middle of their places.  Values are
    counted before they are ordered, and ordered over many tasks, so the few positions
    are no hot groups.
    """
    p, info = F.col("p"), F.col("info")
    ranked = game_mode(info["gameMode"], info["queueId"]) == "Ranked"
    field = seats(docs).where(ranked & (info["gameDuration"] > min_duration) & (p["teamPosition"] != ""))
    totals = {
        "cs": total_cs(p["totalMinionsKilled"], p["neutralMinionsKilled"]),
        "gold": p["goldEarned"], "damage": p["totalDamageDealtToChampions"], "vision": p["visionScore"],
    }
    # Quotients of whole numbers of this size are equal as doubles only if the fractions are.
    values = F.array(*[
        F.struct(F.lit(name).alias("measure"), (F.coalesce(total, F.lit(0)) / info["gameDuration"]).alias("value"))
        for name, total in totals.items()
    ])
    rows = field.select("username", p["teamPosition"].alias("position"), F.inline(values))
    keys = ["position", "measure"]
    counts = rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("equal"))
    below = running_agg(counts, keys, ["value"], "equal", "sum", "below", inclusive=False)
    everyone = counts.groupBy(*keys).agg(F.sum("equal").alias("everyone"))
    places = below.join(everyone, keys).select(
        *keys, "value", (100 * (F.col("below") + F.col("equal") / 2) / F.col("everyone")).alias("percentile")
    )
    mine = rows.where("username IS NOT NULL").join(places, [*keys, "value"])
    return mine.groupBy("username", "position").agg(
        F.count_if(F.col("measure") == "cs").alias("games"),
        *[F.avg(F.when(F.col("measure") == name, F.col("percentile"))).alias(f"{name}_pct") for name in totals],
    )


def player_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_percentiles(MatchLoad.from_landed(spark, source_dir).docs)
