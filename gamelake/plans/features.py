"""Training features for win prediction: what was known before each game began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.operators.ordering import running_agg
from gamelake.plans.load import LOADED_TABLES_SQL, MatchLoad
from gamelake.plans.reports import player_matches

#: The features in SQL, from each game's own view of the past.
PREGAME_FEATURES_SQL = LOADED_TABLES_SQL + """,
timed AS (SELECT *, datetime + to_microseconds(CAST(game_duration * 1000000 AS BIGINT)) AS ends FROM matches),
games AS (SELECT pi.*, m.patch_id, m.datetime, m.ends FROM player_info pi JOIN timed m USING (match_id)),
used AS (
    SELECT pa.match_id, m.patch_id, m.ends, pa.p.championName AS champ, pa.p.win AS win
    FROM parts pa JOIN timed m USING (match_id) WHERE pa.p.win IS NOT NULL
),
own AS (
    SELECT a.match_id, a.username, count(b.match_id) AS player_games, count(*) FILTER (WHERE b.win) AS player_wins,
        count(*) FILTER (WHERE b.player_champ = a.player_champ) AS champ_games,
        count(*) FILTER (WHERE b.player_champ = a.player_champ AND b.win) AS champ_wins,
        (epoch_us(any_value(a.datetime)) - epoch_us(max(b.ends))) / 1000000 AS rest_seconds
    FROM games a LEFT JOIN games b ON b.username = a.username AND b.match_id <> a.match_id AND b.ends <= a.datetime
    GROUP BY a.match_id, a.username
),
asked AS (
    SELECT DISTINCT match_id, patch_id, datetime, unnest([player_champ, opposing_champ]) AS champ FROM games
),
patch_games AS (
    SELECT a.match_id, a.champ, count(u.match_id) AS n, count(*) FILTER (WHERE u.win) AS wins
    FROM asked a LEFT JOIN used u ON u.champ = a.champ AND u.patch_id = a.patch_id AND u.match_id <> a.match_id AND u.ends <= a.datetime
    WHERE a.champ <> 'Unknown' GROUP BY a.match_id, a.champ
)
SELECT g.match_id, g.username, o.player_games, o.player_wins, o.champ_games, o.champ_wins, o.rest_seconds,
    c.n AS champ_patch_games, c.wins AS champ_patch_wins, e.n AS opponent_patch_games, e.wins AS opponent_patch_wins, g.win
FROM games g JOIN own o ON o.match_id = g.match_id AND o.username = g.username
LEFT JOIN patch_games c ON c.match_id = g.match_id AND c.champ = g.player_champ
LEFT JOIN patch_games e ON e.match_id = g.match_id AND e.champ = g.opposing_champ
"""


def past_record(asked: DataFrame, played: DataFrame, keys: list[str], name: str) -> DataFrame:
    """What ``played`` holds of each key of ``asked`` when the asking match begins.

    ``asked`` has ``match_id, datetime`` and the keys, each match and key once; ``played``
    has ``match_id, datetime, ends, win`` and the keys.  A game counts from the moment it
    ends, and never for its own match.  Adds ``{name}_games, {name}_wins, {name}_last``.

    Ends and starts of a key form one time line with running totals, computed over many
    tasks, so a popular champion or very active player is no hot group.
    """
    # Games of no length end as they begin.  They come after the starts of that instant,
    # so that none counts for itself; for each other they are counted below.
    instant = F.col("ends") == F.col("datetime")
    ends = played.groupBy(*keys, F.col("ends").alias("at"), F.when(instant, 2).otherwise(0).alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("win").alias("w")
    )
    none = F.lit(0).cast("long")
    starts = asked.select(*keys, F.col("datetime").alias("at"), F.lit(1).alias("kind"), none.alias("n"), none.alias("w")).distinct()
    line, order = ends.unionByName(starts), ["at", "kind"]
    line = running_agg(line, keys, order, "n", "sum", "games")
    line = running_agg(line, keys, order, "w", "sum", "wins")
    line = running_agg(line, keys, order, F.when(F.col("kind") != 1, F.col("at")), "max", "last")
    known = line.where("kind = 1").select(*keys, F.col("at").alias("datetime"), "games", "wins", "last")

    others = played.where(instant).select(*keys, "datetime", "win", F.col("match_id").alias("other"))
    same = asked.join(others, [*keys, "datetime"]).where("match_id <> other").groupBy(*keys, "match_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("win").alias("w")
    )
    return asked.join(known, [*keys, "datetime"]).join(same, [*keys, "match_id"], "left").select(
        "match_id", *keys,
        (F.col("games") + F.coalesce("n", F.lit(0))).alias(f"{name}_games"),
        (F.col("wins") + F.coalesce("w", F.lit(0))).alias(f"{name}_wins"),
        F.when(F.col("n") > 0, F.col("datetime")).otherwise(F.col("last")).alias(f"{name}_last"),
    )


def pregame_features(player_info: DataFrame, matches: DataFrame, participants: DataFrame) -> DataFrame:
    """One row per tracked game with the records of player, champion and opponent before it began.

    Only games that had ended by then count, so later matches change no row.
    """
    length = F.make_dt_interval(secs=F.col("game_duration").cast("decimal(18,6)"))
    timed = matches.select("match_id", "patch_id", "datetime", (F.col("datetime") + length).alias("ends"))
    games = player_matches(player_info, timed)
    player = past_record(games.select("match_id", "datetime", "username"), games, ["username"], "player")
    champ = past_record(
        games.select("match_id", "datetime", "username", "player_champ"), games, ["username", "player_champ"], "champ"
    ).drop("player_champ", "champ_last")

    used = participants.where("win IS NOT NULL").select("match_id", "win", F.col("champion_name").alias("name")).join(timed, "match_id")
    names = F.explode(F.array_distinct(F.array("player_champ", "opposing_champ"))).alias("name")
    asked = games.select("match_id", "datetime", "patch_id", names).where("name <> 'Unknown'").distinct()
    patch = past_record(asked, used, ["patch_id", "name"], "patch").drop("patch_id", "patch_last")

    def of(column: str, name: str) -> DataFrame:
        return patch.select(
            "match_id", F.col("name").alias(column),
            F.col("patch_games").alias(f"{name}_patch_games"), F.col("patch_wins").alias(f"{name}_patch_wins"),
        )

    rows = games.join(player, ["match_id", "username"]).join(champ, ["match_id", "username"])
    rows = rows.join(of("player_champ", "champ"), ["match_id", "player_champ"], "left")
    rows = rows.join(of("opposing_champ", "opponent"), ["match_id", "opposing_champ"], "left")
    rest = F.expr(
        "extract(DAY FROM datetime - player_last) * 86400D + extract(HOUR FROM datetime - player_last) * 3600"
        " + extract(MINUTE FROM datetime - player_last) * 60 + extract(SECOND FROM datetime - player_last)"
    )
    return rows.select(
        "match_id", "username", "player_games", "player_wins", "champ_games", "champ_wins", rest.alias("rest_seconds"),
        "champ_patch_games", "champ_patch_wins", "opponent_patch_games", "opponent_patch_wins", "win",
    )


def pregame_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    load = MatchLoad.from_landed(spark, source_dir)
    return pregame_features(load.table("player_info"), load.table("matches"), load.participant_rows())
