"""Reports on how games went: item purchases and gold by minute, objectives and bans.

Timelines and objective records hold one row per match, so each report joins
them once with the loaded matches and works inside the joined row; only the
final counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions import game_mode, patch_id
from gamelake.operators import normalize
from gamelake.operators.rates import rate, win_counts
from gamelake.plans.load import LOADED_TABLES_SQL, MatchLoad, backfill, default_store
from gamelake.schemas import ITEM_FIELDS
from gamelake.sources.landed import read_landed
from gamelake.sources.store import TableStore

MINUTE_MS = 60_000

# What the reports return, in plain SQL (DuckDB dialect) on top of the load rules.
_FRAMES_SQL = LOADED_TABLES_SQL + """, timed AS (
    SELECT match_id, unnest(frames) AS f FROM match_timelines
), minutes AS (
    SELECT match_id, CAST(f.timestamp // 60000 AS INTEGER) AS minute, f.participants AS listed,
        row_number() OVER (PARTITION BY match_id, f.timestamp // 60000 ORDER BY f.timestamp) AS nth
    FROM timed WHERE f.timestamp >= 0
), standings AS (
    SELECT match_id, minute, unnest(listed) AS s FROM minutes WHERE nth = 1
), results AS (
    SELECT match_id, CAST(t->>'teamId' AS INTEGER) AS team_id, CAST(t->>'win' AS BOOLEAN) AS win
    FROM (SELECT match_id, unnest(json_extract(body, '$.info.teams[*]')) AS t FROM chosen)
)
"""

LANE_GOLD_CURVE_SQL = _FRAMES_SQL + """, duels AS (
    SELECT ft.match_id, ft.username, ft.pos + 1 AS mine,
        (SELECT o.pos + 1 FROM parts o
         WHERE o.match_id = ft.match_id AND o.p.lane = ft.p.lane AND o.p.teamId <> ft.p.teamId AND o.p.puuid <> ft.p.puuid
         ORDER BY o.pos LIMIT 1) AS theirs
    FROM first_tracked ft WHERE ft.user_rank = 1
)
SELECT i.match_id, i.username, a.minute, i.player_champ, i.opposing_champ, i.win,
    CAST(a.s.total_gold - b.s.total_gold AS BIGINT) AS gold_diff,
    CAST(a.s.minions_killed + a.s.jungle_minions_killed - b.s.minions_killed - b.s.jungle_minions_killed AS BIGINT) AS cs_diff
FROM player_info i
JOIN duels d ON d.match_id = i.match_id AND d.username = i.username
JOIN standings a ON a.match_id = i.match_id AND a.s.participant_id = d.mine
JOIN standings b ON b.match_id = i.match_id AND b.minute = a.minute AND b.s.participant_id = d.theirs
WHERE i.opposing_champ <> 'Unknown'
"""

GOLD_LEAD_WINRATES_SQL = _FRAMES_SQL + """, sized AS (
    SELECT match_id, count(*) AS players, min(p.teamId) AS a, max(p.teamId) AS b FROM parts GROUP BY match_id HAVING count(DISTINCT p.teamId) = 2
), leads AS (
    SELECT z.match_id, st.minute, any_value(z.a) AS a, any_value(z.b) AS b,
        sum(CASE WHEN pa.p.teamId = z.a THEN st.s.total_gold ELSE -st.s.total_gold END) AS lead
    FROM sized z JOIN parts pa ON pa.match_id = z.match_id
    JOIN standings st ON st.match_id = z.match_id AND st.s.participant_id = pa.pos + 1
    GROUP BY z.match_id, st.minute HAVING count(st.s.total_gold) = any_value(z.players)
)
SELECT m.game_mode, l.minute, CAST(abs(l.lead) // 1000 AS INTEGER) AS lead_thousands,
    count(*) AS games, count(*) FILTER (r.win) AS wins, count(*) FILTER (r.win) / count(*) AS win_rate
FROM leads l JOIN matches m ON m.match_id = l.match_id
JOIN results r ON r.match_id = l.match_id AND r.team_id = CASE WHEN l.lead > 0 THEN l.a ELSE l.b END
WHERE l.lead <> 0 AND r.win IS NOT NULL GROUP BY ALL
"""

OBJECTIVE_CONTROL_WINRATES_SQL = _FRAMES_SQL + """, taken AS (
    SELECT match_id, t.team_id AS team_id, unnest(t.objectives) AS o
    FROM (SELECT match_id, unnest(teams) AS t FROM team_objectives)
), entries AS (
    SELECT s.match_id, s.team_id, s.o, r.win FROM taken s JOIN results r ON r.match_id = s.match_id AND r.team_id = s.team_id
    WHERE s.o.first IS NOT NULL AND s.o.kills IS NOT NULL AND r.win IS NOT NULL
)
SELECT m.game_mode, x.o.name AS objective, x.o.first AS took_first, CAST(x.o.kills - y.o.kills AS BIGINT) AS kill_diff,
    count(*) AS games, count(*) FILTER (x.win) AS wins, count(*) FILTER (x.win) / count(*) AS win_rate
FROM entries x JOIN entries y ON y.match_id = x.match_id AND y.o.name = x.o.name AND y.team_id <> x.team_id
JOIN matches m ON m.match_id = x.match_id GROUP BY ALL
"""

CHAMPION_BAN_RATES_SQL = LOADED_TABLES_SQL + """, games AS (
    SELECT c.match_id, m.patch_id, c.info.queueId AS queue_id, c.body FROM chosen c JOIN matches m ON m.match_id = c.match_id
), bans AS (
    SELECT DISTINCT match_id, patch_id, queue_id, try_cast(id AS BIGINT) AS champion_id
    FROM (SELECT * EXCLUDE (body), unnest(json_extract(body, '$.info.teams[*].bans[*].championId')) AS id FROM games)
), names AS (
    SELECT try_cast(p->>'championId' AS BIGINT) AS champion_id, min(p->>'championName') AS champion_name
    FROM (SELECT unnest(json_extract(body, '$.info.participants[*]')) AS p FROM games) GROUP BY 1
), totals AS (SELECT patch_id, queue_id, count(*) AS matches FROM games GROUP BY ALL)
SELECT b.patch_id, b.queue_id, b.champion_id, any_value(n.champion_name) AS champion_name, count(*) AS matches_banned,
    any_value(t.matches) AS matches, count(*) / any_value(t.matches) AS ban_rate
FROM bans b JOIN totals t ON t.patch_id IS NOT DISTINCT FROM b.patch_id AND t.queue_id IS NOT DISTINCT FROM b.queue_id
LEFT JOIN names n ON n.champion_id = b.champion_id
WHERE b.champion_id > 0 GROUP BY b.patch_id, b.queue_id, b.champion_id
"""

_TIMES_SQL = LOADED_TABLES_SQL + """, bought AS (
    SELECT match_id, b.participant_id AS participant_id, b.item_id AS item_id, max(b.timestamp) / 1000 AS bought_at
    FROM (SELECT match_id, unnest(purchases) AS b FROM match_timelines) GROUP BY ALL
), slots AS (
    SELECT match_id, champ_name, pos, unnest(range(1, 9)) AS slot,
        unnest([p.item0, p.item1, p.item2, p.item3, p.item4, p.item5, p.item6, p.item7]) AS item_id
    FROM champ_source WHERE pick = 1
), times AS (
    SELECT s.match_id, s.champ_name, s.slot, b.bought_at FROM slots s LEFT JOIN bought b
        ON b.match_id = s.match_id AND b.participant_id = s.pos + 1 AND b.item_id = s.item_id AND s.item_id <> 0
)
"""

ITEM_PURCHASE_TIMES_SQL = _TIMES_SQL + (
    "SELECT match_id, champ_name, "
    + ", ".join(f"max(bought_at) FILTER (slot = {i}) AS purchase_time{i}" for i in range(1, 9))
    + " FROM times GROUP BY match_id, champ_name"
)

NEXT_ITEM_WINRATES_SQL = _TIMES_SQL + """, named AS (
    SELECT match_id, champ_name, unnest(range(1, 7)) AS slot, unnest([item1, item2, item3, item4, item5, item6]) AS name FROM items
), steps AS (
    SELECT i.player_champ, i.win, n.name AS next_item,
        lag(n.name) OVER (PARTITION BY i.match_id, i.username ORDER BY t.bought_at, t.slot) AS item
    FROM player_info i JOIN named n ON n.match_id = i.match_id AND n.champ_name = i.player_champ
    JOIN times t ON t.match_id = n.match_id AND t.champ_name = n.champ_name AND t.slot = n.slot
    WHERE t.bought_at IS NOT NULL AND n.name <> 'Unknown'
)
SELECT player_champ, item, next_item, count(*) AS steps, count(win) AS games, count(*) FILTER (win) AS wins,
    count(*) FILTER (win) / nullif(count(win), 0) AS win_rate
FROM steps GROUP BY player_champ, item, next_item
"""


def _element(elements: Column, field: str, value: Column) -> Column:
    """The first element whose ``field`` is ``value``, NULL if there is none."""
    return F.get(F.filter(elements, lambda e: e[field] == value), 0)


def _mode(info: Column) -> Column:
    return game_mode(info["gameMode"], info["queueId"]).alias("game_mode")


# ------------------------------------------------------------- purchases


def purchase_times(docs: DataFrame, timelines: DataFrame) -> DataFrame:
    """Seconds into the game at which each item of a champion's final build was last bought.

    One row per ``items`` row; a slot without an id or a purchase is NULL.
    """
    rows = normalize.champion_sources(docs).select("match_id", "src")
    rows = rows.join(timelines.select("match_id", "purchases"), "match_id", "left").select(
        "match_id", "src", F.filter("purchases", lambda p: p["participant_id"] == F.col("src.pos") + 1).alias("bought")
    )

    def last_bought(item: Column) -> Column:
        times = F.transform(F.filter("bought", lambda p: p["item_id"] == item), lambda p: p["timestamp"])
        return F.when(item != 0, F.array_max(times) / 1000)

    times = [last_bought(F.col(f"src.{field}")).alias(f"purchase_time{i}") for i, field in enumerate(ITEM_FIELDS, 1)]
    return rows.select("match_id", F.col("src.championName").alias("champ_name"), *times)


def with_purchase_times(items: DataFrame, times: DataFrame) -> DataFrame:
    """``items`` with its purchase-time columns taken from ``times``."""
    bare = items.drop(*[c for c in times.columns if c.startswith("purchase_time")])
    return bare.join(times, ["match_id", "champ_name"], "left").select(*items.columns)


def fill_purchase_times(store: TableStore, times: DataFrame) -> DataFrame:
    """Fill the purchase-time columns of the stored ``items``; other columns stay."""
    # The table cannot be read while it is replaced.
    store.overwrite("items", with_purchase_times(store.read("items"), times))
    return store.read("items").select(*times.columns)


def next_item_winrates(player_info: DataFrame, items: DataFrame) -> DataFrame:
    """What followed each item in the finished builds of tracked players, and how those games ended."""
    slots = F.array(*[
        F.struct(F.col(f"purchase_time{i}").alias("time"), F.lit(i).alias("slot"), F.col(f"item{i}").alias("name")) for i in range(1, 7)
    ])
    build = F.array_sort(F.filter(slots, lambda s: s["time"].isNotNull() & (s["name"] != "Unknown")))
    games = player_info.join(
        items.select("match_id", F.col("champ_name").alias("player_champ"), build.alias("build")), ["match_id", "player_champ"]
    )
    steps = F.transform("build", lambda s, i: F.struct(F.get("build", i - 1)["name"].alias("item"), s["name"].alias("next_item")))
    counted = games.select("player_champ", "win", F.explode(steps).alias("step")).groupBy("player_champ", "step.item", "step.next_item")
    return counted.agg(F.count(F.lit(1)).alias("steps"), *win_counts()).withColumn("win_rate", rate(F.col("wins"), F.col("games")))


# ------------------------------------------------------------------ gold


def minute_frames(timelines: DataFrame) -> DataFrame:
    """``match_id, minute, frame``: the participants in the earliest frame of each minute."""
    timed = F.array_sort(F.filter("frames", lambda f: f["timestamp"] >= 0))

    def minute(frame: Column) -> Column:
        return F.floor(frame["timestamp"] / MINUTE_MS).cast("int")

    rows = timelines.select("match_id", timed.alias("timed"))
    first = F.filter("timed", lambda f, i: (i == 0) | (minute(f) != minute(F.get("timed", i - 1))))
    return rows.select("match_id", F.explode(first).alias("f")).select(
        "match_id", minute(F.col("f")).alias("minute"), F.col("f.participants").alias("frame")
    )


def lane_gold_curve(docs: DataFrame, timelines: DataFrame) -> DataFrame:
    """Gold and creep score of tracked players minus their lane opponent's, by minute."""
    me = F.col("me")
    opponent = F.get(
        F.filter("parts", lambda q: (q["lane"] == me["lane"]) & (q["teamId"] != me["teamId"]) & (q["puuid"] != me["puuid"])), 0
    )
    players = normalize.player_rows(docs).where(F.col("opposing_champ") != "Unknown").select(
        "match_id", "username", me["championName"].alias("player_champ"), "opposing_champ", me["win"].alias("win"),
        (F.col("pos") + 1).alias("mine"), (opponent["pos"] + 1).alias("theirs"),
    )
    rows = players.join(minute_frames(timelines), "match_id").select(
        "*", _element(F.col("frame"), "participant_id", F.col("mine")).alias("p"),
        _element(F.col("frame"), "participant_id", F.col("theirs")).alias("q"),
    )

    def creeps(p: str) -> Column:
        return F.col(f"{p}.minions_killed").cast("bigint") + F.col(f"{p}.jungle_minions_killed")

    return rows.where("p IS NOT NULL AND q IS NOT NULL").select(
        "match_id", "username", "minute", "player_champ", "opposing_champ", "win",
        (F.col("p.total_gold").cast("bigint") - F.col("q.total_gold")).alias("gold_diff"), (creeps("p") - creeps("q")).alias("cs_diff"),
    )


def gold_lead_winrates(docs: DataFrame, timelines: DataFrame) -> DataFrame:
    """How often the team ahead in gold wins, by mode, minute and thousands of gold ahead.

    Covers games of two teams, and frames that know the gold of every participant.
    """
    team_of = F.transform("parts", lambda p: p["teamId"])
    games = docs.select(
        "match_id", _mode(F.col("info")), team_of.alias("team_of"), F.array_distinct(team_of).alias("ids"), F.col("info.teams").alias("teams")
    ).where(F.size("ids") == 2)
    gold = F.transform("team_of", lambda t, i: F.struct(t.alias("team"), _element(F.col("frame"), "participant_id", i + 1)["total_gold"].alias("gold")))
    frames = games.join(minute_frames(timelines), "match_id").select("game_mode", "minute", "ids", "teams", gold.alias("gold"))

    def team_gold(team: int) -> Column:
        own = F.filter("gold", lambda g: g["team"] == F.get("ids", team))
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, g: total + g["gold"])

    ahead = frames.where(~F.exists("gold", lambda g: g["gold"].isNull())).select(
        "game_mode", "minute", "ids", "teams", (team_gold(0) - team_gold(1)).alias("lead")
    )
    richer = F.when(F.col("lead") > 0, F.get("ids", 0)).otherwise(F.get("ids", 1))
    won = ahead.where("lead <> 0").select(
        "game_mode", "minute", F.floor(F.abs("lead") / 1000).cast("int").alias("lead_thousands"),
        _element(F.col("teams"), "teamId", richer)["win"].alias("win"),
    )
    counted = won.where(F.col("win").isNotNull()).groupBy("game_mode", "minute", "lead_thousands").agg(*win_counts())
    return counted.withColumn("win_rate", rate(F.col("wins"), F.col("games")))


# ---------------------------------------------------- objectives and bans


def objective_control_winrates(docs: DataFrame, objectives: DataFrame) -> DataFrame:
    """How often teams win that took an objective first, or took more or fewer of it than the others.

    An objective counts where both teams' records and results are complete.
    """
    records = objectives.where(F.size("teams") == 2).select("match_id", F.col("teams").alias("records"))
    games = docs.select("match_id", _mode(F.col("info")), F.col("info.teams").alias("results")).join(records, "match_id")
    a, b = F.get("records", 0), F.get("records", 1)
    sides = games.select("game_mode", "results", F.explode(F.array(F.struct(a.alias("own"), b.alias("other")), F.struct(b.alias("own"), a.alias("other")))).alias("side"))

    def won(side: str) -> Column:
        return _element(F.col("results"), "teamId", F.col(f"side.{side}.team_id"))["win"]

    taken = sides.where(won("other").isNotNull()).select(
        "game_mode", won("own").alias("win"), F.col("side.other.objectives").alias("others"), F.explode("side.own.objectives").alias("own")
    ).withColumn("other", _element(F.col("others"), "name", F.col("own.name")))
    complete = taken.where("win IS NOT NULL AND own.first IS NOT NULL AND own.kills IS NOT NULL AND other.first IS NOT NULL AND other.kills IS NOT NULL")
    counted = complete.groupBy(
        "game_mode", F.col("own.name").alias("objective"), F.col("own.first").alias("took_first"),
        (F.col("own.kills").cast("bigint") - F.col("other.kills")).alias("kill_diff"),
    ).agg(*win_counts())
    return counted.withColumn("win_rate", rate(F.col("wins"), F.col("games")))


def champion_ban_rates(docs: DataFrame) -> DataFrame:
    """Share of matches in which each champion was banned, per patch and queue."""
    none = F.array().cast("array<bigint>")
    by_team = F.transform("info.teams", lambda t: F.coalesce(F.transform(t["bans"], lambda b: b["championId"]), none))
    banned = F.array_distinct(F.filter(F.flatten(by_team), lambda c: c > 0))
    games = docs.select(patch_id(F.col("info.gameVersion")).alias("patch_id"), F.col("info.queueId").alias("queue_id"), banned.alias("banned"))
    totals = games.groupBy(F.col("patch_id").alias("p"), F.col("queue_id").alias("q")).agg(F.count(F.lit(1)).alias("matches"))
    bans = games.select("patch_id", "queue_id", F.explode("banned").alias("champion_id"))
    bans = bans.groupBy("patch_id", "queue_id", "champion_id").agg(F.count(F.lit(1)).alias("matches_banned"))
    names = docs.select(F.explode("parts").alias("p")).groupBy(F.col("p.championId").alias("champion_id")).agg(F.min("p.championName").alias("champion_name"))
    same = F.col("patch_id").eqNullSafe(F.col("p")) & F.col("queue_id").eqNullSafe(F.col("q"))
    return bans.join(totals, same).join(names, "champion_id", "left").select(
        "patch_id", "queue_id", "champion_id", "champion_name", "matches_banned", "matches",
        rate(F.col("matches_banned"), F.col("matches")).alias("ban_rate"),
    )


# ------------------------------------------------------------------ jobs


def item_purchase_times_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the match tables, then fill the purchase times of ``items`` from the timelines."""
    load = MatchLoad.from_landed(spark, source_dir)
    store = store or default_store(spark, "purchase-times")
    backfill(load, store)
    return fill_purchase_times(store, purchase_times(load.docs, read_landed(spark, source_dir, "match_timelines")))


def next_item_winrates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    load = MatchLoad.from_landed(spark, source_dir)
    times = purchase_times(load.docs, read_landed(spark, source_dir, "match_timelines"))
    return next_item_winrates(load.table("player_info"), with_purchase_times(load.table("items"), times))


def lane_gold_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lane_gold_curve(MatchLoad.from_landed(spark, source_dir).docs, read_landed(spark, source_dir, "match_timelines"))


def gold_lead_winrates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_lead_winrates(MatchLoad.from_landed(spark, source_dir).docs, read_landed(spark, source_dir, "match_timelines"))


def objective_control_winrates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return objective_control_winrates(MatchLoad.from_landed(spark, source_dir).docs, read_landed(spark, source_dir, "team_objectives"))


def champion_ban_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return champion_ban_rates(MatchLoad.from_landed(spark, source_dir).docs)
