"""The end-user reports over the five match tables.

Each report is a pure function of table DataFrames; the ``*_job`` style
functions at the bottom (named after the report) build the tables from a
landed source folder first.  Champion arguments are optional everywhere:
leaving them out computes every champion or matchup in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions import build_label, cs_per_min, time_label
from gamelake.operators.item_slots import best_items, item_slot_rates, rank_items, top_items
from gamelake.operators.ordering import group_positions
from gamelake.operators.rates import win_rate_pct
from gamelake.plans.load import LOADED_TABLES_SQL, MatchLoad
from gamelake.sources.store import TableStore, models_store

_SLOT_ROWS_SQL = """,
player_item_rows AS (
    SELECT pi.*, i.item1, i.item2, i.item3, i.item4, i.item5, i.item6, i.primary_rune
    FROM player_info pi JOIN items i ON i.match_id = pi.match_id AND i.champ_name = pi.player_champ
),
slot_rows AS (
    SELECT player_champ, opposing_champ, win, 1 AS slot, item1 AS item FROM player_item_rows
    UNION ALL SELECT player_champ, opposing_champ, win, 2, item2 FROM player_item_rows
    UNION ALL SELECT player_champ, opposing_champ, win, 3, item3 FROM player_item_rows
    UNION ALL SELECT player_champ, opposing_champ, win, 4, item4 FROM player_item_rows
    UNION ALL SELECT player_champ, opposing_champ, win, 5, item5 FROM player_item_rows
    UNION ALL SELECT player_champ, opposing_champ, win, 6, item6 FROM player_item_rows
),
kept_slot_rows AS (SELECT * FROM slot_rows WHERE item IS NOT NULL AND win IS NOT NULL)
"""

#: Ranked win rate per champion, in SQL.
CHAMP_WINRATES_SQL = LOADED_TABLES_SQL + """
SELECT pi.player_champ,
    CAST(count(*) FILTER (WHERE pi.win) * 100 AS DOUBLE) / NULLIF(count(pi.win), 0) AS win_rate_pct,
    count(pi.win) AS games_played
FROM player_info pi JOIN matches m USING (match_id)
WHERE m.game_mode = 'Ranked'
GROUP BY pi.player_champ
"""

#: Per-match performance in games over ten minutes, in SQL.
PLAYER_MATCH_STATS_SQL = LOADED_TABLES_SQL + """
SELECT pi.match_id, m.datetime, pi.username, pi.player_champ, pi.opposing_champ, pi.lane_played, pi.win,
    m.game_mode, m.game_duration, cs.gold_earned, cs.kills, cs.deaths, cs.assists,
    cs.cs / (m.game_duration / 60.0) AS cs_per_min, cs.vision_score
FROM player_info pi JOIN matches m USING (match_id)
JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
WHERE m.game_duration > 600
  AND EXISTS (SELECT 1 FROM items i WHERE i.match_id = pi.match_id AND i.champ_name = pi.player_champ)
"""

#: Full per-slot item table with ranks, in SQL.
ITEM_SLOT_WIN_RATES_SQL = LOADED_TABLES_SQL + _SLOT_ROWS_SQL + """,
rates AS (
    SELECT player_champ, slot, item, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
        CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
    FROM kept_slot_rows GROUP BY player_champ, slot, item
)
SELECT player_champ, slot, item, games, wins, win_rate,
    CAST(row_number() OVER (PARTITION BY player_champ, slot ORDER BY win_rate DESC, item) AS INTEGER) AS rank
FROM rates
"""

#: Best item per champion and slot, in SQL.
BEST_BUILD_SQL = LOADED_TABLES_SQL + _SLOT_ROWS_SQL + """,
rates AS (
    SELECT player_champ, slot, item, count(*) AS games,
        CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
    FROM kept_slot_rows GROUP BY player_champ, slot, item
),
ranked_items AS (
    SELECT *, row_number() OVER (PARTITION BY player_champ, slot ORDER BY win_rate DESC, item) AS rn FROM rates
)
SELECT player_champ, slot, item, win_rate, games FROM ranked_items WHERE rn = 1
"""

#: Top three items per champion, opponent and slot, in SQL.
MATCHUP_ITEMS_SQL = LOADED_TABLES_SQL + _SLOT_ROWS_SQL + """,
rates AS (
    SELECT player_champ, opposing_champ, slot, item, count(*) AS games,
        CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
    FROM kept_slot_rows GROUP BY player_champ, opposing_champ, slot, item
),
ranked_items AS (
    SELECT *, row_number() OVER (PARTITION BY player_champ, opposing_champ, slot ORDER BY win_rate DESC, item) AS rn
    FROM rates
)
SELECT player_champ, opposing_champ, slot, CAST(rn AS INTEGER) AS rank, item, win_rate, games
FROM ranked_items WHERE rn <= 3
"""

#: CS per minute in time order per champion, in SQL.
CS_TREND_SQL = LOADED_TABLES_SQL + """,
trend_rows AS (
    SELECT DISTINCT pi.match_id, m.datetime, pi.username, pi.player_champ, pi.opposing_champ, pi.lane_played,
        pi.win, cs.kills, cs.deaths,
        CASE WHEN m.game_duration = 0 THEN NULL ELSE cs.cs / (m.game_duration / 60.0) END AS cs_per_min,
        cs.vision_score
    FROM player_info pi JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
    JOIN matches m ON m.match_id = pi.match_id
)
SELECT *, row_number() OVER (PARTITION BY player_champ ORDER BY datetime, match_id, username) AS pos
FROM trend_rows
"""


# ---------------------------------------------------------------- joins


def player_matches(player_info: DataFrame, matches: DataFrame) -> DataFrame:
    """Tracked players' rows with their match columns."""
    return player_info.join(matches, "match_id")


def player_items(player_info: DataFrame, items: DataFrame) -> DataFrame:
    """Tracked players' rows with the items of their own champion."""
    it = items.withColumnRenamed("match_id", "_mid")
    return player_info.join(
        it, (player_info.match_id == it._mid) & (player_info.player_champ == it.champ_name)
    ).drop("_mid")


def player_stats(player_info: DataFrame, champ_stats: DataFrame) -> DataFrame:
    """Tracked players' rows with the stats of their own champion."""
    cs = champ_stats.withColumnRenamed("match_id", "_mid")
    return player_info.join(
        cs, (player_info.match_id == cs._mid) & (player_info.player_champ == cs.champ_name)
    ).drop("_mid", "champ_name")


# ---------------------------------------------------------------- reports


def champ_winrates(player_info: DataFrame, matches: DataFrame) -> DataFrame:
    """Ranked win rate (0-100) and games per champion, pooled over players."""
    ranked = player_matches(player_info, matches).where(F.col("game_mode") == "Ranked")
    rates = win_rate_pct(ranked, ["player_champ"])
    return rates.select("player_champ", "win_rate_pct", F.col("games").alias("games_played"))


def player_match_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per-match performance of tracked players in games over ten minutes.

    The ``items`` table only acts as a filter (a semi-join): a row needs an
    items row for its champion as well as a ``champ_stats`` row.
    """
    pi, m = tables["player_info"], tables["matches"]
    items_keys = tables["items"].select(F.col("match_id").alias("_mid"), F.col("champ_name").alias("_champ"))
    with_items = pi.join(
        items_keys, (pi.match_id == items_keys._mid) & (pi.player_champ == items_keys._champ), "left_semi"
    )
    rows = player_stats(with_items, tables["champ_stats"]).join(m.where(F.col("game_duration") > 600), "match_id")
    return rows.select(
        "match_id", "datetime", "username", "player_champ", "opposing_champ", "lane_played", "win",
        "game_mode", "game_duration", "gold_earned", "kills", "deaths", "assists",
        cs_per_min(F.col("cs"), F.col("game_duration")).alias("cs_per_min"),
        "vision_score",
    )


def _champ_filter(df: DataFrame, champ: str | None, opponent: str | None = None) -> DataFrame:
    if champ is not None:
        df = df.where(F.col("player_champ") == F.lit(champ))
    if opponent is not None:
        df = df.where(F.col("opposing_champ") == F.lit(opponent))
    return df


def item_slot_win_rates(player_info: DataFrame, items: DataFrame) -> DataFrame:
    """Full ranked per-slot item table for every champion."""
    rates = item_slot_rates(player_items(player_info, items), ["player_champ"])
    ranked = rank_items(rates, ["player_champ"])
    return ranked.select(
        "player_champ", F.col("slot").cast("int").alias("slot"), "item", "games", "wins", "win_rate",
        F.col("rank").cast("int").alias("rank"),
    )


def best_build(player_info: DataFrame, items: DataFrame, champ: str | None = None) -> DataFrame:
    """Best item per slot (1-6) for each champion (or one champion)."""
    rows = _champ_filter(player_items(player_info, items), champ)
    best = best_items(item_slot_rates(rows, ["player_champ"]), ["player_champ"])
    return best.select("player_champ", F.col("slot").cast("int").alias("slot"), "item", "win_rate", "games")


def best_build_labels(best: DataFrame) -> DataFrame:
    """Printed lines of a best build, e.g. ``ITEM1: Axe (Win Rate: 100.00%)``."""
    return best.select("player_champ", "slot", build_label(F.col("slot"), F.col("item"), F.col("win_rate")).alias("label"))


def matchup_items(
    player_info: DataFrame,
    items: DataFrame,
    champ: str | None = None,
    opponent: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Top ``k`` items per slot for each champion against each lane opponent."""
    keys = ["player_champ", "opposing_champ"]
    rows = _champ_filter(player_items(player_info, items), champ, opponent)
    top = top_items(item_slot_rates(rows, keys), keys, k)
    return top.select(
        *keys, F.col("slot").cast("int").alias("slot"), F.col("rank").cast("int").alias("rank"),
        "item", "win_rate", "games",
    )


def cs_trend(tables: dict[str, DataFrame], champ: str | None = None) -> DataFrame:
    """CS per minute of tracked players' games, positioned in time order per champion."""
    rows = player_stats(tables["player_info"], tables["champ_stats"]).join(tables["matches"], "match_id")
    rows = _champ_filter(rows, champ).select(
        "match_id", "datetime", "username", "player_champ", "opposing_champ", "lane_played", "win",
        "kills", "deaths", cs_per_min(F.col("cs"), F.col("game_duration")).alias("cs_per_min"), "vision_score",
    ).distinct()
    return group_positions(rows, ["player_champ"], ["datetime", "match_id", "username"], "pos")


def cs_trend_labels(trend: DataFrame) -> DataFrame:
    return trend.select("match_id", "username", "pos", time_label(F.col("datetime")).alias("time_label"))


def champion_choices(player_info: DataFrame, items: DataFrame) -> DataFrame:
    """Sorted distinct champions with item data, positioned 1.. in binary order."""
    champs = player_items(player_info, items).select("player_champ").where(F.col("player_champ").isNotNull()).distinct()
    return group_positions(champs.withColumn("_all", F.lit(0)), ["_all"], ["player_champ"], "pos").select(
        "player_champ", F.col("pos").cast("int").alias("pos")
    )


def opponent_choices(player_info: DataFrame, items: DataFrame) -> DataFrame:
    """Per champion, its sorted distinct lane opponents."""
    pairs = (
        player_items(player_info, items)
        .select("player_champ", "opposing_champ")
        .where(F.col("player_champ").isNotNull() & F.col("opposing_champ").isNotNull())
        .distinct()
    )
    return group_positions(pairs, ["player_champ"], ["opposing_champ"], "pos").select(
        "player_champ", "opposing_champ", F.col("pos").cast("int").alias("pos")
    )


def wide_match_export(tables: dict[str, DataFrame], compat: bool = False) -> DataFrame:
    """One wide row per champion per match: matches, champs, items, champ_stats.

    Rows pair ``items`` and ``champ_stats`` on the champion; ``compat``
    reproduces the original export's pairing on the match alone.
    """
    items = tables["items"]
    stats = tables["champ_stats"]
    keys = ["match_id"] if compat else ["match_id", "champ_name"]
    if compat:
        stats = stats.drop("champ_name")
    wide = tables["matches"].join(tables["champs"], "match_id").join(items, "match_id").join(stats, keys)
    cols = (
        tables["matches"].columns
        + [c for c in tables["champs"].columns if c != "match_id"]
        + [c for c in items.columns if c != "match_id"]
        + [c for c in tables["champ_stats"].columns if c not in ("match_id", "champ_name")]
    )
    return wide.select(*cols)


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return MatchLoad.from_landed(spark, source_dir).tables()


def champ_winrates_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store ``champ_winrates`` (replaced on each run)."""
    t = _tables(spark, source_dir)
    store = store or models_store(spark)
    return store.publish_table("champ_winrates", champ_winrates(t["player_info"], t["matches"]))


def player_match_stats_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``player_match_stats`` as a view."""
    store = store or TableStore(spark, "")
    return store.publish_view("player_match_stats", player_match_stats(_tables(spark, source_dir)))


def refresh_stats_models(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild both stats models; one row per model with its kind and row count."""
    t = _tables(spark, source_dir)
    store = store or models_store(spark)
    table = store.publish_table("champ_winrates", champ_winrates(t["player_info"], t["matches"]))
    view = store.publish_view("player_match_stats", player_match_stats(t))
    counts = [("champ_winrates", "table", table.count()), ("player_match_stats", "view", view.count())]
    return spark.createDataFrame(counts, "model string, kind string, row_count bigint")


def best_build_job(spark: SparkSession, source_dir: str, champ: str | None = None) -> DataFrame:
    t = _tables(spark, source_dir)
    return best_build(t["player_info"], t["items"], champ)


def best_build_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return best_build_labels(best_build(t["player_info"], t["items"]))


def matchup_items_job(
    spark: SparkSession, source_dir: str, champ: str | None = None, opponent: str | None = None, k: int = 3
) -> DataFrame:
    t = _tables(spark, source_dir)
    return matchup_items(t["player_info"], t["items"], champ, opponent, k)


def item_slot_win_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return item_slot_win_rates(t["player_info"], t["items"])


def cs_trend_job(spark: SparkSession, source_dir: str, champ: str | None = None) -> DataFrame:
    return cs_trend(_tables(spark, source_dir), champ)


def cs_trend_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cs_trend_labels(cs_trend(_tables(spark, source_dir)))


def champion_choices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return champion_choices(t["player_info"], t["items"])


def opponent_choices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return opponent_choices(t["player_info"], t["items"])


def wide_match_export_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Export the wide rows as table ``wide_match_export``, in place of the last export."""
    store = store or models_store(spark)
    return store.publish_table("wide_match_export", wide_match_export(_tables(spark, source_dir)))


def compat_items_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """``items`` as the original loader filled it, for parity with data it stored.

    That loader took a champion's items from the earliest participant on the
    champion, tracked or not, and gave every row the runes of participant 0.
    """
    return MatchLoad.from_landed(spark, source_dir).table("items", compat=True)


# ------------------------------------------------- more expected results in SQL

CHAMPION_CHOICES_SQL = LOADED_TABLES_SQL + """,
champ_names AS (
    SELECT DISTINCT pi.player_champ FROM player_info pi
    JOIN items i ON i.match_id = pi.match_id AND i.champ_name = pi.player_champ
    WHERE pi.player_champ IS NOT NULL
)
SELECT player_champ, CAST(row_number() OVER (ORDER BY player_champ) AS INTEGER) AS pos FROM champ_names
"""

OPPONENT_CHOICES_SQL = LOADED_TABLES_SQL + """,
pairs AS (
    SELECT DISTINCT pi.player_champ, pi.opposing_champ FROM player_info pi
    JOIN items i ON i.match_id = pi.match_id AND i.champ_name = pi.player_champ
    WHERE pi.player_champ IS NOT NULL AND pi.opposing_champ IS NOT NULL
)
SELECT player_champ, opposing_champ,
    CAST(row_number() OVER (PARTITION BY player_champ ORDER BY opposing_champ) AS INTEGER) AS pos
FROM pairs
"""

BEST_BUILD_LABELS_SQL = BEST_BUILD_SQL.rstrip().replace(
    "SELECT player_champ, slot, item, win_rate, games FROM ranked_items WHERE rn = 1",
    "SELECT player_champ, slot, 'ITEM' || slot || ': ' || item || ' (Win Rate: ' || printf('%.2f', win_rate * 100) || '%)' AS label "
    "FROM ranked_items WHERE rn = 1",
)

CS_TREND_LABELS_SQL = CS_TREND_SQL.rstrip().replace(
    "SELECT *, row_number() OVER (PARTITION BY player_champ ORDER BY datetime, match_id, username) AS pos\nFROM trend_rows",
    "SELECT match_id, username, row_number() OVER (PARTITION BY player_champ ORDER BY datetime, match_id, username) AS pos, "
    "strftime(datetime, '%Y-%m-%d %H:%M') AS time_label\nFROM trend_rows",
)

WIDE_MATCH_EXPORT_SQL = LOADED_TABLES_SQL + """
SELECT m.*, c.friend_champ1, c.friend_champ2, c.friend_champ3, c.friend_champ4, c.friend_champ5,
    c.enemy_champ1, c.enemy_champ2, c.enemy_champ3, c.enemy_champ4, c.enemy_champ5,
    i.* EXCLUDE (match_id), s.gold_earned, s.kills, s.deaths, s.assists, s.cs, s.vision_score
FROM items i JOIN matches m ON m.match_id = i.match_id JOIN champs c ON c.match_id = i.match_id
JOIN champ_stats s ON s.match_id = i.match_id AND s.champ_name = i.champ_name
"""

REFRESH_STATS_MODELS_SQL = LOADED_TABLES_SQL + """
SELECT 'champ_winrates' AS model, 'table' AS kind,
    (SELECT count(DISTINCT pi.player_champ) FROM player_info pi JOIN matches m USING (match_id)
     WHERE m.game_mode = 'Ranked') AS row_count
UNION ALL
SELECT 'player_match_stats', 'view',
    (SELECT count(*) FROM player_info pi JOIN matches m USING (match_id)
     JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
     WHERE m.game_duration > 600
       AND EXISTS (SELECT 1 FROM items i WHERE i.match_id = pi.match_id AND i.champ_name = pi.player_champ))
"""

COMPAT_ITEMS_TABLE_SQL = LOADED_TABLES_SQL + """,
first_on_champ AS (
    SELECT pa.match_id, pa.p.championName AS champ_name, pa.p,
        row_number() OVER (PARTITION BY pa.match_id, pa.p.championName ORDER BY pa.pos) AS pick
    FROM parts pa WHERE pa.p.championName IS NOT NULL AND pa.p.championName <> ''
),
compat_ids AS (
    SELECT f.match_id, f.champ_name,
        z.p.perks.styles[1].selections[1].perk AS primary_id,
        z.p.perks.styles[2].selections[1].perk AS secondary_id,
        f.p.item0 AS i1, f.p.item1 AS i2, f.p.item2 AS i3, f.p.item3 AS i4, f.p.item4 AS i5, f.p.item5 AS i6,
        f.p.item6 AS i7, f.p.item7 AS i8
    FROM first_on_champ f JOIN parts z ON z.match_id = f.match_id AND z.pos = 0
    WHERE f.pick = 1
)
SELECT x.match_id, x.champ_name,
    CASE WHEN x.primary_id IS NULL THEN NULL
         ELSE coalesce((SELECT rune_name FROM rune_dim WHERE rune_id = x.primary_id), 'Unknown (' || x.primary_id || ')') END AS primary_rune,
    CASE WHEN x.secondary_id IS NULL THEN NULL
         ELSE coalesce((SELECT rune_name FROM rune_dim WHERE rune_id = x.secondary_id), 'Unknown (' || x.secondary_id || ')') END AS secondary_rune,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i1), 'Unknown') AS item1, CAST(NULL AS DOUBLE) AS purchase_time1,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i2), 'Unknown') AS item2, CAST(NULL AS DOUBLE) AS purchase_time2,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i3), 'Unknown') AS item3, CAST(NULL AS DOUBLE) AS purchase_time3,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i4), 'Unknown') AS item4, CAST(NULL AS DOUBLE) AS purchase_time4,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i5), 'Unknown') AS item5, CAST(NULL AS DOUBLE) AS purchase_time5,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i6), 'Unknown') AS item6, CAST(NULL AS DOUBLE) AS purchase_time6,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i7), 'Unknown') AS item7, CAST(NULL AS DOUBLE) AS purchase_time7,
    coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i8), 'Unknown') AS item8, CAST(NULL AS DOUBLE) AS purchase_time8
FROM compat_ids x
"""
