"""Analytics over the match tables and the participant rows.

Pure DataFrame functions over the stored tables (``t`` is the dict of the
five tables) and, where a query looks at all ten participants, the
participant rows of loaded matches.  Aggregates are grouped counts and sums
(map-side combined); per-player and per-champion sequences use the
distributed running helpers of :mod:`gamelake.operators.ordering`, so a
very active player or a popular champion is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions import cs_per_min, rate, total_cs
from gamelake.operators.ordering import group_positions, running_agg
from gamelake.operators.rates import win_counts, win_rate_pct, win_rates
from gamelake.plans.load import LOADED_TABLES_SQL
from gamelake.plans.reports import player_items, player_match_stats, player_matches

# ----------------------------------------------------------- win rates


def player_champ_winrates(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"])
    return win_rates(rows, ["username", "player_champ", "game_mode"]).select(
        "username", "player_champ", "game_mode", "games", "wins", "win_rate"
    )


def winrate_by_patch(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"]).where(F.col("game_mode") == "Ranked")
    return win_rate_pct(rows, ["patch_id", "player_champ"]).select(
        "patch_id", "player_champ", "games", "wins", "win_rate_pct"
    )


def matchup_winrates(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"])
    return win_rates(rows, ["player_champ", "opposing_champ"]).select(
        "player_champ", "opposing_champ", "games", "wins", "win_rate"
    )


def lane_winrates(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"]).where(F.col("game_mode") == "Ranked")
    cs = t["champ_stats"].select(F.col("match_id").alias("_mid"), F.col("champ_name").alias("_champ"), "cs")
    rows = rows.join(cs, (rows.match_id == cs._mid) & (rows.player_champ == cs._champ), "left")
    per_min = F.when(F.col("game_duration") > 0, cs_per_min(F.col("cs"), F.col("game_duration")))
    return (
        rows.groupBy("username", "lane_played")
        .agg(*win_counts(), F.avg(per_min).alias("avg_cs_per_min"))
        .select("username", "lane_played", "games", "wins", rate(F.col("wins"), F.col("games")).alias("win_rate"), "avg_cs_per_min")
    )


def kda_by_champion(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_match_stats(t)
    agg = rows.groupBy("username", "player_champ").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("kills").alias("avg_kills"),
        F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
        F.sum("kills").alias("_k"), F.sum("deaths").alias("_d"), F.sum("assists").alias("_a"),
    )
    kda = (F.col("_k") + F.col("_a")).cast("double") / F.when(F.col("_d") == 0, F.lit(1)).otherwise(F.col("_d"))
    return agg.select("username", "player_champ", "games", "avg_kills", "avg_deaths", "avg_assists", kda.alias("kda"))


def rune_win_rates(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_items(t["player_info"], t["items"]).where(F.col("primary_rune").isNotNull())
    return win_rates(rows, ["player_champ", "primary_rune"]).select(
        "player_champ", "primary_rune", "games", "wins", "win_rate"
    )


# ---------------------------------------------------- participant views


def tracked_with_participants(t: dict[str, DataFrame], tracked: DataFrame, parts: DataFrame) -> DataFrame:
    """player_info rows with their tracked participant's ``team_id`` and ``pos``.

    Of tracked accounts with one name in a match, player_info holds the first in list order.
    """
    first = tracked.groupBy("match_id", "username").agg(F.min(F.struct("pos", "puuid")).alias("me"))
    me = first.select("match_id", "username", F.col("me.pos").alias("my_pos"), F.col("me.puuid").alias("my_puuid"))
    mine = parts.select("match_id", F.col("pos").alias("my_pos"), F.col("team_id").alias("my_team"))
    return t["player_info"].join(me, ["match_id", "username"]).join(mine, ["match_id", "my_pos"])


def gold_diff_vs_lane_opponent(t: dict[str, DataFrame], tracked: DataFrame, parts: DataFrame) -> DataFrame:
    rows = tracked_with_participants(t, tracked, parts).where(F.col("opposing_champ") != "Unknown")
    me = parts.select(
        "match_id", F.col("pos").alias("my_pos"), F.col("lane").alias("my_lane"), "puuid",
        F.coalesce("gold_earned", F.lit(0)).alias("my_gold"),
        total_cs(F.col("minions"), F.col("neutral_minions")).alias("my_cs"),
        F.coalesce("damage_to_champions", F.lit(0)).alias("my_dmg"),
    )
    rows = rows.join(me.drop("puuid"), ["match_id", "my_pos"])
    # The lane opponent: first participant with the same lane, another team
    # and another puuid -- found per match by a min over positions.
    opp = parts.select(
        F.col("match_id").alias("opp_mid"), F.col("pos").alias("opp_pos"), F.col("lane").alias("opp_lane"),
        F.col("team_id").alias("opp_team"), F.col("puuid").alias("opp_puuid"),
        F.coalesce("gold_earned", F.lit(0)).alias("opp_gold"),
        total_cs(F.col("minions"), F.col("neutral_minions")).alias("opp_cs"),
        F.coalesce("damage_to_champions", F.lit(0)).alias("opp_dmg"),
    )
    paired = rows.join(
        opp,
        (F.col("match_id") == F.col("opp_mid")) & (F.col("my_lane") == F.col("opp_lane"))
        & (F.col("my_team") != F.col("opp_team")) & (F.col("my_puuid") != F.col("opp_puuid")),
    )
    first = paired.groupBy("match_id", "username").agg(
        F.min_by(
            F.struct("player_champ", "opposing_champ", "win", "my_gold", "my_cs", "my_dmg", "opp_gold", "opp_cs", "opp_dmg"),
            F.col("opp_pos"),
        ).alias("r")
    )
    return first.select(
        "match_id", "username", "r.player_champ", "r.opposing_champ", "r.win",
        (F.col("r.my_gold") - F.col("r.opp_gold")).cast("bigint").alias("gold_diff"),
        (F.col("r.my_cs") - F.col("r.opp_cs")).cast("bigint").alias("cs_diff"),
        (F.col("r.my_dmg") - F.col("r.opp_dmg")).cast("bigint").alias("damage_diff"),
    )


def champion_pick_rates(t: dict[str, DataFrame], parts: DataFrame) -> DataFrame:
    m = t["matches"].select("match_id", "patch_id", "game_mode")
    rows = parts.where(F.col("champion_name").isNotNull()).join(m, "match_id")
    per_champ = rows.groupBy("patch_id", "game_mode", "champion_name").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_distinct("match_id").alias("matches_with"),
        *win_counts(),
    )
    totals = m.groupBy("patch_id", "game_mode").agg(F.count(F.lit(1)).alias("_matches"))
    keys = [
        per_champ.patch_id.eqNullSafe(totals.patch_id),
        per_champ.game_mode.eqNullSafe(totals.game_mode),
    ]
    joined = per_champ.join(totals, keys).drop(totals.patch_id).drop(totals.game_mode)
    return joined.select(
        "patch_id", "game_mode", "champion_name", "picks", "matches_with",
        rate(F.col("matches_with"), F.col("_matches")).alias("pick_rate"),
        "games", "wins", rate(F.col("wins"), F.col("games")).alias("win_rate"),
    )


def item_popularity_by_patch(t: dict[str, DataFrame], parts: DataFrame) -> DataFrame:
    m = t["matches"].select("match_id", "patch_id")
    rows = parts.join(m, "match_id")
    uses = rows.select("patch_id", "match_id", "pos", F.explode(F.slice("items", 1, 6)).alias("item_id")).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != 0)
    )
    per_item = uses.groupBy("patch_id", "item_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("match_id", "pos").alias("builds"),
    )
    totals = rows.groupBy("patch_id").agg(F.count(F.lit(1)).alias("_parts"))
    joined = per_item.join(totals, per_item.patch_id.eqNullSafe(totals.patch_id)).drop(totals.patch_id)
    return joined.select("patch_id", "item_id", "uses", "builds", rate(F.col("builds"), F.col("_parts")).alias("build_share"))


def _others(t, tracked, parts, same_team: bool) -> DataFrame:
    """player_info rows paired with the other participants on (or against) their team."""
    rows = tracked_with_participants(t, tracked, parts)
    others = parts.select(
        F.col("match_id").alias("o_mid"), F.col("pos").alias("o_pos"), F.col("team_id").alias("o_team"),
        F.col("puuid").alias("o_puuid"), F.col("champion_name").alias("o_champ"),
    )
    team = (F.col("o_team") == F.col("my_team")) if same_team else (F.col("o_team") != F.col("my_team"))
    cond = (F.col("match_id") == F.col("o_mid")) & (F.col("o_pos") != F.col("my_pos")) & team
    return rows.join(others, cond).drop("o_mid")


def teammate_champion_winrates(t, tracked, parts) -> DataFrame:
    rows = _others(t, tracked, parts, True).where(F.col("o_champ").isNotNull())
    return win_rates(rows.withColumnRenamed("o_champ", "teammate_champ"), ["player_champ", "teammate_champ"]).select(
        "player_champ", "teammate_champ", "games", "wins", "win_rate"
    )


def enemy_champion_winrates(t, tracked, parts) -> DataFrame:
    rows = _others(t, tracked, parts, False).where(F.col("o_champ").isNotNull())
    return win_rates(rows.withColumnRenamed("o_champ", "enemy_champ"), ["player_champ", "enemy_champ"]).select(
        "player_champ", "enemy_champ", "games", "wins", "win_rate"
    )


def _met_players(rows: DataFrame, name: str, min_games: int) -> DataFrame:
    """Per (username, other puuid): games met in at least ``min_games`` matches."""
    per_match = rows.where(F.col("o_puuid").isNotNull()).groupBy("username", "o_puuid", "match_id").agg(
        F.first("win").alias("win")
    )
    agg = per_match.groupBy("username", "o_puuid").agg(F.count(F.lit(1)).alias("_met"), *win_counts())
    return agg.where(F.col("_met") >= min_games).select(
        "username", F.col("o_puuid").alias(name), "games", "wins", rate(F.col("wins"), F.col("games")).alias("win_rate")
    )


def duo_partner_winrates(t, tracked, parts, min_games: int = 3) -> DataFrame:
    return _met_players(_others(t, tracked, parts, True), "partner_puuid", min_games)


def nemesis_players(t, tracked, parts, min_games: int = 3) -> DataFrame:
    return _met_players(_others(t, tracked, parts, False), "opponent_puuid", min_games)


def cs_per_min_by_lane_patch(t: dict[str, DataFrame], parts: DataFrame) -> DataFrame:
    m = t["matches"].where(F.col("game_duration") > 600).select("match_id", "patch_id", "game_duration")
    rows = parts.where(F.col("lane").isin("TOP", "JUNGLE", "MIDDLE", "BOTTOM")).join(m, "match_id")
    per_min = cs_per_min(total_cs(F.col("minions"), F.col("neutral_minions")), F.col("game_duration"))
    return rows.groupBy("patch_id", F.col("lane")).agg(
        F.count(F.lit(1)).alias("participants"), F.avg(per_min).alias("avg_cs_per_min")
    )


# ------------------------------------------------------- activity


def daily_player_activity(t: dict[str, DataFrame]) -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"])
    return rows.groupBy("username", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("win").alias("wins"),
        F.sum(F.col("game_duration") / 60.0).alias("minutes_played"),
        F.count_distinct("player_champ").alias("distinct_champions"),
    )


def hourly_play_pattern(t: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    rows = player_matches(t["player_info"], t["matches"])
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("datetime"))
    # dayofweek: 1 = Sunday .. 7 = Saturday; shifted to 1 = Monday .. 7 = Sunday.
    weekday = ((F.dayofweek(local) + 5) % 7 + 1).cast("int")
    return rows.groupBy("username", weekday.alias("weekday"), F.hour(local).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")
    )


def game_duration_histogram(t: dict[str, DataFrame]) -> DataFrame:
    m = t["matches"]
    bucket = (F.floor(F.col("game_duration") / 300) * 5).cast("bigint")
    per = m.groupBy("game_mode", bucket.alias("bucket_start_min")).agg(F.count(F.lit(1)).alias("matches"))
    totals = m.groupBy("game_mode").agg(F.count(F.lit(1)).alias("_all"))
    joined = per.join(totals, per.game_mode.eqNullSafe(totals.game_mode)).drop(totals.game_mode)
    return joined.select("game_mode", "bucket_start_min", "matches", rate(F.col("matches"), F.col("_all")).alias("share"))


def player_champion_pool(t: dict[str, DataFrame]) -> DataFrame:
    per = t["player_info"].groupBy("username", "player_champ").agg(F.count(F.lit(1)).alias("games"))
    totals = t["player_info"].groupBy("username").agg(F.count(F.lit(1)).alias("_all"))
    joined = per.join(totals, "username").withColumn("share", rate(F.col("games"), F.col("_all")))
    # Ranks within one player's pool: a pool holds at most one row per
    # champion, which the game's champion list bounds.
    w = Window.partitionBy("username").orderBy(F.col("games").desc(), F.col("player_champ"))
    return joined.select(
        "username", "player_champ", "games", "share", F.row_number().over(w).cast("int").alias("rank")
    )


def item_pair_cooccurrence(t: dict[str, DataFrame], min_games: int = 5) -> DataFrame:
    rows = player_items(t["player_info"], t["items"])
    items = F.array_sort(
        F.array_distinct(F.filter(F.array(*[F.col(f"item{i}") for i in range(1, 7)]), lambda x: x.isNotNull() & (x != "Unknown")))
    )
    with_set = rows.select("player_champ", "win", items.alias("s"))
    # All ordered pairs within one build (at most 15 from six slots).
    pairs = with_set.select(
        "player_champ", "win",
        F.explode(
            F.flatten(F.transform("s", lambda a, i: F.transform(F.slice("s", i + 2, 6), lambda b: F.struct(a.alias("a"), b.alias("b")))))
        ).alias("p"),
    )
    agg = pairs.groupBy("player_champ", F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b")).agg(
        F.count(F.lit(1)).alias("rows"), *win_counts()
    )
    return agg.where(F.col("rows") >= min_games).select(
        "player_champ", "item_a", "item_b", F.col("rows").alias("games"),
        rate(F.col("wins"), F.col("games")).alias("win_rate"),
    )


def patch_summary(t: dict[str, DataFrame]) -> DataFrame:
    m = t["matches"]
    per = m.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("datetime").alias("first_match"),
        F.max("datetime").alias("last_match"),
        rate(F.count_if(F.col("game_mode") == "Ranked"), F.count(F.lit(1))).alias("ranked_share"),
    )
    players = (
        t["player_info"].join(m.select("match_id", "patch_id"), "match_id")
        .groupBy("patch_id").agg(F.count_distinct("username").alias("tracked_players"))
    )
    joined = per.join(players, per.patch_id.eqNullSafe(players.patch_id), "left").drop(players.patch_id)
    return joined.select(
        "patch_id", "matches", "first_match", "last_match",
        F.coalesce("tracked_players", F.lit(0)).alias("tracked_players"), "ranked_share",
    )


def stat_outlier_games(t: dict[str, DataFrame], min_rows: int = 30, z_limit: float = 4.0) -> DataFrame:
    rows = player_match_stats(t)
    stats = rows.groupBy("player_champ").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("cs_per_min").alias("_m"), F.stddev_pop("cs_per_min").alias("_s")
    ).where((F.col("_n") >= min_rows) & (F.col("_s") > 0))
    joined = rows.join(stats, "player_champ")
    return joined.where(F.abs(F.col("cs_per_min") - F.col("_m")) > F.lit(z_limit) * F.col("_s")).select(
        "match_id", "username", "player_champ", "cs_per_min", ((F.col("cs_per_min") - F.col("_m")) / F.col("_s")).alias("z")
    )


def cs_trend_slopes(t: dict[str, DataFrame], min_games: int = 5) -> DataFrame:
    rows = player_match_stats(t)
    first = rows.groupBy("username").agg(F.min("datetime").alias("_t0"), F.count(F.lit(1)).alias("_n"))
    x = (F.unix_micros(F.col("datetime").cast("timestamp")) - F.unix_micros(F.col("_t0").cast("timestamp"))) / F.lit(86_400_000_000.0)
    y = F.col("cs_per_min")
    rows = rows.join(first.where(F.col("_n") >= min_games), "username").select("username", x.alias("x"), y.alias("y"))
    # Centered sums per player (second pass over the player's means) keep
    # the slope numerically stable.
    means = rows.groupBy("username").agg(F.avg("x").alias("_mx"), F.avg("y").alias("_my"), F.count(F.lit(1)).alias("games"))
    c = rows.join(means, "username")
    sums = c.groupBy("username", "games", "_my").agg(
        F.sum((F.col("x") - F.col("_mx")) * (F.col("y") - F.col("_my"))).alias("_sxy"),
        F.sum((F.col("x") - F.col("_mx")) * (F.col("x") - F.col("_mx"))).alias("_sxx"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx") * 30.0)
    return sums.select("username", "games", F.col("_my").alias("mean_cs_per_min"), slope.alias("slope_per_30_days"))


# ----------------------------------------------------------- sequences


def _player_games(t: dict[str, DataFrame]) -> DataFrame:
    return player_matches(t["player_info"], t["matches"])


def champion_mastery_curve(t: dict[str, DataFrame], max_n: int = 50) -> DataFrame:
    rows = group_positions(_player_games(t), ["username", "player_champ"], ["datetime", "match_id"], "nth")
    capped = F.least(F.col("nth"), F.lit(max_n)).cast("bigint")
    agg = rows.groupBy("player_champ", capped.alias("nth")).agg(*win_counts())
    return agg.select("player_champ", "nth", "games", "wins", rate(F.col("wins"), F.col("games")).alias("win_rate"))


def rolling_form(t: dict[str, DataFrame], window: int = 20) -> DataFrame:
    """Rolling win rate over each player's last ``window`` games.

    Game numbers come from :func:`group_positions`; each game then meets the
    games of its own and the previous block of ``window`` numbers through an
    equi-join on ``(username, block)``, so every row pairs with at most
    ``2 * window`` rows however many games a player has.
    """
    games = group_positions(_player_games(t), ["username"], ["datetime", "match_id"], "game_no")
    games = games.select("match_id", "username", "datetime", "game_no", "win")
    block = F.floor((F.col("game_no") - 1) / window)
    target = games.withColumn("_blk", block)
    source = games.select(
        F.col("username").alias("_u"), F.col("game_no").alias("_g"), F.col("win").alias("_w"), block.alias("_b0")
    )
    source = source.select("_u", "_g", "_w", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_blk"))
    pairs = target.join(source, (target.username == source._u) & (target._blk == source._blk)).where(
        (F.col("_g") <= F.col("game_no")) & (F.col("_g") > F.col("game_no") - window)
    )
    agg = pairs.groupBy("match_id", "username", "datetime", "game_no").agg(
        F.count(F.lit(1)).alias("games_in_window"), F.count("_w").alias("_games"), F.count_if("_w").alias("_wins")
    )
    return agg.select(
        "match_id", "username", "datetime", "game_no", "games_in_window",
        rate(F.col("_wins"), F.col("_games")).alias("rolling_win_rate"),
    )


def win_streaks(t: dict[str, DataFrame]) -> DataFrame:
    """Longest win and loss streaks and the current streak per player.

    Gaps and islands: a streak is the set of rows where the game number
    minus the number within (player, result) is constant.
    """
    rows = _player_games(t).where(F.col("win").isNotNull()).select("username", "match_id", "datetime", "win")
    rows = group_positions(rows, ["username"], ["datetime", "match_id"], "g")
    rows = group_positions(rows, ["username", "win"], ["datetime", "match_id"], "gw")
    streaks = rows.groupBy("username", "win", (F.col("g") - F.col("gw")).alias("island")).agg(
        F.count(F.lit(1)).alias("len"), F.max("g").alias("last_g")
    )
    per = streaks.groupBy("username").agg(
        F.coalesce(F.max(F.when(F.col("win"), F.col("len"))), F.lit(0)).alias("longest_win_streak"),
        F.coalesce(F.max(F.when(~F.col("win"), F.col("len"))), F.lit(0)).alias("longest_loss_streak"),
        F.max_by(F.when(F.col("win"), F.col("len")).otherwise(-F.col("len")), F.col("last_g")).alias("current_streak"),
        F.sum("len").alias("games"),
    )
    return per.select(
        "username", F.col("games").cast("bigint"), F.col("longest_win_streak").cast("bigint"),
        F.col("longest_loss_streak").cast("bigint"), F.col("current_streak").cast("bigint"),
    )


def play_sessions_frame(games: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from ``username, match_id, datetime, game_duration, win`` rows.

    A row opens a session when its start is more than ``gap_minutes`` after
    the latest end among the player's earlier rows.  Both the running latest
    end and the running session count are distributed running aggregates.
    """
    ends = games.withColumn(
        "_end", F.col("datetime") + F.make_dt_interval(secs=F.col("game_duration").cast("decimal(18,6)"))
    )
    order = ["datetime", "match_id"]
    ends = running_agg(ends, ["username"], order, "_end", "max", "_prev_end", inclusive=False)
    starts = ends.withColumn(
        "_start",
        (F.col("_prev_end").isNull() | (F.col("datetime") > F.col("_prev_end") + F.make_dt_interval(mins=F.lit(gap_minutes)))).cast("int"),
    )
    numbered = running_agg(starts, ["username"], order, "_start", "sum", "_session", inclusive=True)
    return numbered.groupBy("username", "_session").agg(
        F.min("datetime").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.count(F.lit(1)).alias("games"),
        F.count_if("win").alias("wins"),
    ).select("username", "session_start", "session_end", "games", "wins")


def play_sessions(t: dict[str, DataFrame], gap_minutes: int = 30) -> DataFrame:
    games = _player_games(t).select("username", "match_id", "datetime", "game_duration", "win")
    return play_sessions_frame(games, gap_minutes)


# ------------------------------------------------------ expected results in SQL
# Each statement appends to the load's WITH list (see loaded_tables.sql).

_PM = """,
pm AS (SELECT pi.*, m.patch_id, m.datetime, m.game_duration, m.game_mode FROM player_info pi JOIN matches m USING (match_id))
"""

PLAYER_CHAMP_WINRATES_SQL = LOADED_TABLES_SQL + _PM + """
SELECT username, player_champ, game_mode, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) AS DOUBLE) / NULLIF(count(win), 0) AS win_rate
FROM pm GROUP BY ALL
"""

WINRATE_BY_PATCH_SQL = LOADED_TABLES_SQL + _PM + """
SELECT patch_id, player_champ, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) * 100 AS DOUBLE) / NULLIF(count(win), 0) AS win_rate_pct
FROM pm WHERE game_mode = 'Ranked' GROUP BY ALL
"""

MATCHUP_WINRATES_SQL = LOADED_TABLES_SQL + _PM + """
SELECT player_champ, opposing_champ, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) AS DOUBLE) / NULLIF(count(win), 0) AS win_rate
FROM pm GROUP BY ALL
"""

LANE_WINRATES_SQL = LOADED_TABLES_SQL + _PM + """
SELECT pm.username, pm.lane_played, count(pm.win) AS games, count(*) FILTER (WHERE pm.win) AS wins,
    CAST(count(*) FILTER (WHERE pm.win) AS DOUBLE) / NULLIF(count(pm.win), 0) AS win_rate,
    avg(CASE WHEN pm.game_duration > 0 THEN cs.cs / (pm.game_duration / 60.0) END) AS avg_cs_per_min
FROM pm LEFT JOIN champ_stats cs ON cs.match_id = pm.match_id AND cs.champ_name = pm.player_champ
WHERE pm.game_mode = 'Ranked' GROUP BY ALL
"""

RUNE_WIN_RATES_SQL = LOADED_TABLES_SQL + """
SELECT pi.player_champ, i.primary_rune, count(pi.win) AS games, count(*) FILTER (WHERE pi.win) AS wins,
    CAST(count(*) FILTER (WHERE pi.win) AS DOUBLE) / NULLIF(count(pi.win), 0) AS win_rate
FROM player_info pi JOIN items i ON i.match_id = pi.match_id AND i.champ_name = pi.player_champ
WHERE i.primary_rune IS NOT NULL GROUP BY ALL
"""

DAILY_PLAYER_ACTIVITY_SQL = LOADED_TABLES_SQL + _PM + """
SELECT username, CAST(datetime AS DATE) AS day, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
    sum(game_duration / 60.0) AS minutes_played, count(DISTINCT player_champ) AS distinct_champions
FROM pm GROUP BY ALL
"""

GAME_DURATION_HISTOGRAM_SQL = LOADED_TABLES_SQL + """,
hist AS (SELECT game_mode, CAST(floor(game_duration / 300) * 5 AS BIGINT) AS bucket_start_min, count(*) AS matches
         FROM matches GROUP BY ALL)
SELECT game_mode, bucket_start_min, matches,
    CAST(matches AS DOUBLE) / sum(matches) OVER (PARTITION BY game_mode) AS share
FROM hist
"""

PLAYER_CHAMPION_POOL_SQL = LOADED_TABLES_SQL + """,
pool AS (SELECT username, player_champ, count(*) AS games FROM player_info GROUP BY ALL)
SELECT username, player_champ, games, CAST(games AS DOUBLE) / sum(games) OVER (PARTITION BY username) AS share,
    CAST(row_number() OVER (PARTITION BY username ORDER BY games DESC, player_champ) AS INTEGER) AS rank
FROM pool
"""

PATCH_SUMMARY_SQL = LOADED_TABLES_SQL + """
SELECT m.patch_id, count(*) AS matches, min(m.datetime) AS first_match, max(m.datetime) AS last_match,
    (SELECT count(DISTINCT pi.username) FROM player_info pi JOIN matches m2 USING (match_id) WHERE m2.patch_id = m.patch_id) AS tracked_players,
    CAST(count(*) FILTER (WHERE m.game_mode = 'Ranked') AS DOUBLE) / count(*) AS ranked_share
FROM matches m GROUP BY m.patch_id
"""

KDA_BY_CHAMPION_SQL = LOADED_TABLES_SQL + """,
pms AS (
    SELECT pi.username, pi.player_champ, cs.kills, cs.deaths, cs.assists
    FROM player_info pi JOIN matches m USING (match_id)
    JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
    WHERE m.game_duration > 600
      AND EXISTS (SELECT 1 FROM items i WHERE i.match_id = pi.match_id AND i.champ_name = pi.player_champ)
)
SELECT username, player_champ, count(*) AS games, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths,
    avg(assists) AS avg_assists,
    CAST(sum(kills) + sum(assists) AS DOUBLE) / CASE WHEN sum(deaths) = 0 THEN 1 ELSE sum(deaths) END AS kda
FROM pms GROUP BY ALL
"""

CHAMPION_MASTERY_CURVE_SQL = LOADED_TABLES_SQL + _PM + """,
nth AS (SELECT *, least(row_number() OVER (PARTITION BY username, player_champ ORDER BY datetime, match_id), 50) AS n FROM pm)
SELECT player_champ, CAST(n AS BIGINT) AS nth, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) AS DOUBLE) / NULLIF(count(win), 0) AS win_rate
FROM nth GROUP BY ALL
"""

ROLLING_FORM_SQL = LOADED_TABLES_SQL + _PM + """
SELECT match_id, username, datetime,
    row_number() OVER w AS game_no,
    count(*) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS games_in_window,
    CAST(count(*) FILTER (WHERE win) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE)
        / NULLIF(count(win) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) AS rolling_win_rate
FROM pm WINDOW w AS (PARTITION BY username ORDER BY datetime, match_id)
"""

WIN_STREAKS_SQL = LOADED_TABLES_SQL + _PM + """,
seq AS (
    SELECT username, win, datetime, match_id,
        row_number() OVER (PARTITION BY username ORDER BY datetime, match_id)
        - row_number() OVER (PARTITION BY username, win ORDER BY datetime, match_id) AS island,
        row_number() OVER (PARTITION BY username ORDER BY datetime, match_id) AS g
    FROM pm WHERE win IS NOT NULL
),
streaks AS (SELECT username, win, island, count(*) AS len, max(g) AS last_g FROM seq GROUP BY ALL)
SELECT username, sum(len) AS games,
    coalesce(max(len) FILTER (WHERE win), 0) AS longest_win_streak,
    coalesce(max(len) FILTER (WHERE NOT win), 0) AS longest_loss_streak,
    arg_max(CASE WHEN win THEN len ELSE -len END, last_g) AS current_streak
FROM streaks GROUP BY username
"""

CS_PER_MIN_BY_LANE_PATCH_SQL = LOADED_TABLES_SQL + """
SELECT m.patch_id, pa.p.lane AS lane, count(*) AS participants,
    avg((coalesce(pa.p.totalMinionsKilled, 0) + coalesce(pa.p.neutralMinionsKilled, 0)) / (m.game_duration / 60.0)) AS avg_cs_per_min
FROM parts pa JOIN matches m USING (match_id)
WHERE m.game_duration > 600 AND pa.p.lane IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM')
GROUP BY ALL
"""

CHAMPION_PICK_RATES_SQL = LOADED_TABLES_SQL + """,
per AS (
    SELECT m.patch_id, m.game_mode, pa.p.championName AS champion_name, count(*) AS picks,
        count(DISTINCT pa.match_id) AS matches_with, count(pa.p.win) AS games,
        count(*) FILTER (WHERE pa.p.win) AS wins
    FROM parts pa JOIN matches m USING (match_id) WHERE pa.p.championName IS NOT NULL GROUP BY ALL
),
totals AS (SELECT patch_id, game_mode, count(*) AS n FROM matches GROUP BY ALL)
SELECT per.patch_id, per.game_mode, champion_name, picks, matches_with,
    CAST(matches_with AS DOUBLE) / totals.n AS pick_rate, games, wins,
    CAST(wins AS DOUBLE) / NULLIF(games, 0) AS win_rate
FROM per JOIN totals ON totals.patch_id IS NOT DISTINCT FROM per.patch_id AND totals.game_mode IS NOT DISTINCT FROM per.game_mode
"""

ENEMY_CHAMPION_WINRATES_SQL = LOADED_TABLES_SQL + """,
me AS (
    SELECT pi.match_id, pi.username, pi.player_champ, pi.win, ft.pos AS my_pos, ft.p.teamId AS my_team
    FROM player_info pi JOIN first_tracked ft ON ft.match_id = pi.match_id AND ft.username = pi.username AND ft.user_rank = 1
)
SELECT me.player_champ, o.p.championName AS enemy_champ, count(me.win) AS games,
    count(*) FILTER (WHERE me.win) AS wins,
    CAST(count(*) FILTER (WHERE me.win) AS DOUBLE) / NULLIF(count(me.win), 0) AS win_rate
FROM me JOIN parts o ON o.match_id = me.match_id AND o.p.teamId <> me.my_team
GROUP BY ALL
"""

_ME = """,
me AS (
    SELECT pi.match_id, pi.username, pi.player_champ, pi.opposing_champ, pi.win, ft.pos AS my_pos, ft.p AS mp
    FROM player_info pi JOIN first_tracked ft ON ft.match_id = pi.match_id AND ft.username = pi.username AND ft.user_rank = 1
)
"""

TEAMMATE_CHAMPION_WINRATES_SQL = LOADED_TABLES_SQL + _ME + """
SELECT me.player_champ, o.p.championName AS teammate_champ, count(me.win) AS games,
    count(*) FILTER (WHERE me.win) AS wins,
    CAST(count(*) FILTER (WHERE me.win) AS DOUBLE) / NULLIF(count(me.win), 0) AS win_rate
FROM me JOIN parts o ON o.match_id = me.match_id AND o.p.teamId = me.mp.teamId AND o.pos <> me.my_pos
GROUP BY ALL
"""

NEMESIS_PLAYERS_SQL = LOADED_TABLES_SQL + _ME + """,
met AS (
    SELECT DISTINCT me.username, o.p.puuid AS opponent_puuid, me.match_id, me.win
    FROM me JOIN parts o ON o.match_id = me.match_id AND o.p.teamId <> me.mp.teamId
)
SELECT username, opponent_puuid, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) AS DOUBLE) / NULLIF(count(win), 0) AS win_rate
FROM met GROUP BY ALL HAVING count(*) >= 3
"""

DUO_PARTNER_WINRATES_SQL = LOADED_TABLES_SQL + _ME + """,
met AS (
    SELECT DISTINCT me.username, o.p.puuid AS partner_puuid, me.match_id, me.win
    FROM me JOIN parts o ON o.match_id = me.match_id AND o.p.teamId = me.mp.teamId AND o.pos <> me.my_pos
)
SELECT username, partner_puuid, count(win) AS games, count(*) FILTER (WHERE win) AS wins,
    CAST(count(*) FILTER (WHERE win) AS DOUBLE) / NULLIF(count(win), 0) AS win_rate
FROM met GROUP BY ALL HAVING count(*) >= 3
"""

GOLD_DIFF_VS_LANE_OPPONENT_SQL = LOADED_TABLES_SQL + _ME + """,
opp AS (
    SELECT me.*, o.p AS op, row_number() OVER (PARTITION BY me.match_id, me.username ORDER BY o.pos) AS k
    FROM me JOIN parts o ON o.match_id = me.match_id AND o.p.lane = me.mp.lane
        AND o.p.teamId <> me.mp.teamId AND o.p.puuid <> me.mp.puuid
    WHERE me.opposing_champ <> 'Unknown'
)
SELECT match_id, username, player_champ, opposing_champ, win,
    coalesce(mp.goldEarned, 0) - coalesce(op.goldEarned, 0) AS gold_diff,
    (coalesce(mp.totalMinionsKilled, 0) + coalesce(mp.neutralMinionsKilled, 0))
        - (coalesce(op.totalMinionsKilled, 0) + coalesce(op.neutralMinionsKilled, 0)) AS cs_diff,
    coalesce(mp.totalDamageDealtToChampions, 0) - coalesce(op.totalDamageDealtToChampions, 0) AS damage_diff
FROM opp WHERE k = 1
"""

ITEM_POPULARITY_BY_PATCH_SQL = LOADED_TABLES_SQL + """,
uses AS (
    SELECT m.patch_id, pa.match_id, pa.pos, x.item_id
    FROM parts pa JOIN matches m USING (match_id),
        LATERAL (SELECT unnest([pa.p.item0, pa.p.item1, pa.p.item2, pa.p.item3, pa.p.item4, pa.p.item5]) AS item_id) x
    WHERE x.item_id IS NOT NULL AND x.item_id <> 0
),
per AS (SELECT patch_id, item_id, count(*) AS uses, count(DISTINCT (match_id, pos)) AS builds FROM uses GROUP BY ALL),
totals AS (SELECT m.patch_id, count(*) AS n FROM parts pa JOIN matches m USING (match_id) GROUP BY ALL)
SELECT per.patch_id, item_id, uses, builds, CAST(builds AS DOUBLE) / totals.n AS build_share
FROM per JOIN totals ON totals.patch_id IS NOT DISTINCT FROM per.patch_id
"""

CS_TREND_SLOPES_SQL = LOADED_TABLES_SQL + """,
pms AS (
    SELECT pi.username, m.datetime, cs.cs / (m.game_duration / 60.0) AS y
    FROM player_info pi JOIN matches m USING (match_id)
    JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
    WHERE m.game_duration > 600
      AND EXISTS (SELECT 1 FROM items i WHERE i.match_id = pi.match_id AND i.champ_name = pi.player_champ)
),
xy AS (
    SELECT username, y,
        (epoch_us(datetime) - epoch_us(min(datetime) OVER (PARTITION BY username))) / 86400000000.0 AS x,
        count(*) OVER (PARTITION BY username) AS n
    FROM pms
)
SELECT username, count(*) AS games, avg(y) AS mean_cs_per_min,
    CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) * 30 END AS slope_per_30_days
FROM xy WHERE n >= 5 GROUP BY username
"""

PLAY_SESSIONS_SQL = LOADED_TABLES_SQL + _PM + """,
ends AS (
    SELECT *, datetime + to_microseconds(CAST(game_duration * 1000000 AS BIGINT)) AS game_end FROM pm
),
flagged AS (
    SELECT *, max(game_end) OVER (PARTITION BY username ORDER BY datetime, match_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM ends
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR datetime > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY username ORDER BY datetime, match_id ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT username, min(datetime) AS session_start, max(game_end) AS session_end, count(*) AS games,
    count(*) FILTER (WHERE win) AS wins
FROM numbered GROUP BY username, session
"""

STAT_OUTLIER_GAMES_SQL = LOADED_TABLES_SQL + """,
pms AS (
    SELECT pi.match_id, pi.username, pi.player_champ, cs.cs / (m.game_duration / 60.0) AS cs_per_min
    FROM player_info pi JOIN matches m USING (match_id)
    JOIN champ_stats cs ON cs.match_id = pi.match_id AND cs.champ_name = pi.player_champ
    WHERE m.game_duration > 600
      AND EXISTS (SELECT 1 FROM items i WHERE i.match_id = pi.match_id AND i.champ_name = pi.player_champ)
),
st AS (SELECT player_champ, count(*) AS n, avg(cs_per_min) AS mu, stddev_pop(cs_per_min) AS sd FROM pms GROUP BY ALL)
SELECT p.match_id, p.username, p.player_champ, p.cs_per_min, (p.cs_per_min - st.mu) / st.sd AS z
FROM pms p JOIN st USING (player_champ)
WHERE st.n >= 30 AND st.sd > 0 AND abs(p.cs_per_min - st.mu) > 4 * st.sd
"""

ITEM_PAIR_COOCCURRENCE_SQL = LOADED_TABLES_SQL + """,
builds AS (
    SELECT row_number() OVER () AS b, pi.player_champ, pi.win,
        list_distinct(list_filter([i.item1, i.item2, i.item3, i.item4, i.item5, i.item6],
                                  lambda x: x IS NOT NULL AND x <> 'Unknown')) AS s
    FROM player_info pi JOIN items i ON i.match_id = pi.match_id AND i.champ_name = pi.player_champ
),
one AS (SELECT b, player_champ, win, unnest(s) AS item FROM builds)
SELECT x.player_champ, x.item AS item_a, y.item AS item_b, count(*) AS games,
    CAST(count(*) FILTER (WHERE x.win) AS DOUBLE) / NULLIF(count(x.win), 0) AS win_rate
FROM one x JOIN one y ON x.b = y.b AND x.item < y.item
GROUP BY ALL HAVING count(*) >= 5
"""

HOURLY_PLAY_PATTERN_SQL = LOADED_TABLES_SQL + _PM + """
SELECT username, CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
    count(*) AS games, count(*) FILTER (WHERE win) AS wins
FROM pm GROUP BY ALL
"""
