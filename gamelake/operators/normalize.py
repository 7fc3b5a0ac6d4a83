"""Chosen match documents to the five flat tables.

Everything here is per-match array work (``transform``, ``filter``, ``get``
over the ordered participant list), so building the tables adds no shuffle:
each stage is a projection or an ``explode`` of the one row a match already
has.  Item and rune names come from size-checked broadcast lookups.

Participant roles, all decided within one document:

* tracked participant -- first occurrence of a tracked ``puuid``
* reference participant -- the earliest-listed tracked participant; friends
  share its ``teamId`` (itself included), everyone else is an enemy
* lane opponent -- first participant with the same ``lane``, another
  ``teamId`` and another ``puuid``; ``'Unknown'`` if none
* champion source -- for each distinct non-empty champion name, the
  earliest-listed tracked participant on it, else the earliest-listed one
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import game_mode, match_datetime, patch_id, rune_label, total_cs
from gamelake.operators.documents import with_positions
from gamelake.operators.lookup import lookup_names
from gamelake.schemas import ITEM_FIELDS


def loaded_documents(choice: DataFrame) -> DataFrame:
    """One row per loaded match: ``match_id, fetched_at, requested_for, info,
    parts`` (participants with ``pos``) and ``tracked`` (sorted by ``pos``)."""
    return choice.where(F.col("status") == "loaded").select(
        "match_id",
        F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.requested_for").alias("requested_for"),
        F.col("chosen.info").alias("info"),
        with_positions(F.col("chosen.info.participants")).alias("parts"),
        F.col("chosen.tracked").alias("tracked"),
    )


def _first_per(arr: Column, field: str) -> Column:
    """Elements of ``arr`` whose ``field`` did not occur earlier in ``arr``."""
    return F.filter(
        arr,
        lambda x, i: ~F.exists(F.slice(arr, F.lit(1), i), lambda y: y.getField(field) == x.getField(field)),
    )


def tracked_players(docs: DataFrame) -> DataFrame:
    """One row per loaded match and tracked ``puuid``.

    Columns ``match_id, puuid, pos, username, is_reference``; ``pos`` is the
    puuid's first position and ``is_reference`` marks the lowest one.
    """
    firsts = _first_per(F.col("tracked"), "puuid")
    return docs.select("match_id", F.posexplode(firsts).alias("k", "t")).select(
        "match_id",
        F.col("t.puuid").alias("puuid"),
        F.col("t.pos").cast("int").alias("pos"),
        F.col("t.username").alias("username"),
        (F.col("k") == 0).alias("is_reference"),
    )


def build_matches(docs: DataFrame) -> DataFrame:
    info = F.col("info")
    return docs.select(
        "match_id",
        patch_id(info.getField("gameVersion")).alias("patch_id"),
        match_datetime(info.getField("gameCreation")).alias("datetime"),
        info.getField("gameDuration").cast("double").alias("game_duration"),
        game_mode(info.getField("gameMode"), info.getField("queueId")).alias("game_mode"),
        F.lit(None).cast("string").alias("region"),
    )


def lane_opponent(parts: Column, me: Column) -> Column:
    """Champion of ``me``'s lane opponent within ``parts``, ``'Unknown'`` if none."""
    opp = F.get(
        F.filter(
            parts,
            lambda q: (q["lane"] == me["lane"]) & (q["teamId"] != me["teamId"]) & (q["puuid"] != me["puuid"]),
        ),
        0,
    )
    return F.coalesce(opp.getField("championName"), F.lit("Unknown"))


def position_opponent(parts: Column, me: Column) -> Column:
    """Champion of the first enemy in ``me``'s team position, ``'Unknown'`` if none; NULL where ``me`` has no position."""
    opp = F.get(
        F.filter(
            parts,
            lambda q: (q["teamPosition"] == me["teamPosition"]) & (q["teamId"] != me["teamId"]) & (q["puuid"] != me["puuid"]),
        ),
        0,
    )
    return F.when(me["teamPosition"] != "", F.coalesce(opp.getField("championName"), F.lit("Unknown")))


def _row_owners() -> Column:
    """Tracked participants that get a ``player_info`` row.

    Two tracked accounts sharing a username keep the earlier-listed one.
    """
    return _first_per(_first_per(F.col("tracked"), "puuid"), "username")


def seats(docs: DataFrame) -> DataFrame:
    """One row per participant ``p``, with the ``username`` whose ``player_info`` row is built from it (else NULL)."""
    rows = docs.select("match_id", "info", _row_owners().alias("owners"), F.explode("parts").alias("p"))
    owner = F.get(F.filter("owners", lambda t: t["pos"] == F.col("p.pos")), 0)
    return rows.select("match_id", "info", "p", owner["username"].alias("username"))


def player_rows(docs: DataFrame) -> DataFrame:
    """Tracked participants with their document: one row per player_info row.

    Columns: ``match_id, username, puuid, pos, me, opposing_champ, parts``.
    """
    rows = docs.select("match_id", "parts", F.explode(_row_owners()).alias("t"))
    me = F.get(F.col("parts"), F.col("t.pos"))
    return rows.select(
        "match_id",
        F.col("t.username").alias("username"),
        F.col("t.puuid").alias("puuid"),
        F.col("t.pos").alias("pos"),
        me.alias("me"),
        lane_opponent(F.col("parts"), me).alias("opposing_champ"),
        "parts",
    )


def build_player_info(docs: DataFrame) -> DataFrame:
    rows = player_rows(docs)
    return rows.select(
        "match_id",
        "username",
        F.col("me.teamId").cast("string").alias("team_id"),
        F.col("me.championName").alias("player_champ"),
        "opposing_champ",
        F.col("me.win").alias("win"),
        F.col("me.lane").alias("lane_played"),
    )


def build_champs(docs: DataFrame) -> DataFrame:
    ref = F.get(F.col("parts"), F.get(F.col("tracked"), 0).getField("pos"))
    friends = F.filter("parts", lambda q: q["teamId"] == ref["teamId"])
    enemies = F.filter("parts", lambda q: q["teamId"] != ref["teamId"])
    return docs.select(
        "match_id",
        *[F.get(friends, i).getField("championName").alias(f"friend_champ{i + 1}") for i in range(5)],
        *[F.get(enemies, i).getField("championName").alias(f"enemy_champ{i + 1}") for i in range(5)],
    )


def champion_sources(docs: DataFrame, compat: bool = False) -> DataFrame:
    """One row per loaded match and distinct non-empty champion name.

    ``src`` is the participant the champion's ``items`` and ``champ_stats``
    rows come from.  With ``compat`` the earliest-listed participant on the
    champion is used whether tracked or not.  ``first`` is participant 0.
    """
    names = F.array_distinct(
        F.filter(F.transform("parts", lambda q: q["championName"]), lambda n: n.isNotNull() & (n != ""))
    )
    tracked_pos = F.transform("tracked", lambda t: t["pos"])

    def source(n: Column) -> Column:
        on_champ = F.filter("parts", lambda q: q["championName"] == n)
        if compat:
            return F.get(on_champ, 0)
        mine = F.filter(on_champ, lambda q: F.array_contains(tracked_pos, q["pos"]))
        return F.coalesce(F.get(mine, 0), F.get(on_champ, 0))

    return docs.select(
        "match_id",
        F.get(F.col("parts"), 0).alias("first"),
        F.explode(F.transform(names, source)).alias("src"),
    )


def first_perk(p: Column, style: int) -> Column:
    """Perk id of the first selection of ``styles[style]`` (NULL if missing)."""
    sel = F.get(F.get(p.getField("perks").getField("styles"), style).getField("selections"), 0)
    return sel.getField("perk")


def item_ids(docs: DataFrame, compat: bool = False) -> DataFrame:
    """The ids behind each ``items`` row: ``match_id, champ_name, primary_id, secondary_id, id1..id8``."""
    rune_from = F.col("first") if compat else F.col("src")
    return champion_sources(docs, compat).select(
        "match_id",
        F.col("src.championName").alias("champ_name"),
        first_perk(rune_from, 0).alias("primary_id"),
        first_perk(rune_from, 1).alias("secondary_id"),
        *[F.col(f"src.{field}").alias(f"id{i + 1}") for i, field in enumerate(ITEM_FIELDS)],
    )


def build_items(docs: DataFrame, item_dim: DataFrame, rune_dim: DataFrame, compat: bool = False) -> DataFrame:
    """``items`` rows; ``compat`` reproduces the original loader's crediting.

    Under ``compat`` the source is the earliest participant on the champion
    and both rune names of every row come from participant 0.
    """
    items = lookup_names(
        item_ids(docs, compat), item_dim, "item_id", "item_name", {f"name{i}": F.col(f"id{i}") for i in range(1, 9)}
    )
    named = lookup_names(
        items,
        rune_dim.select(F.col("rune_id").cast("bigint").alias("rune_id"), "rune_name"),
        "rune_id",
        "rune_name",
        {"primary_name": F.col("primary_id").cast("bigint"), "secondary_name": F.col("secondary_id").cast("bigint")},
    )
    cols = [
        "match_id",
        "champ_name",
        rune_label(F.col("primary_id"), F.col("primary_name")).alias("primary_rune"),
        rune_label(F.col("secondary_id"), F.col("secondary_name")).alias("secondary_rune"),
    ]
    for i in range(1, 9):
        cols.append(F.coalesce(F.col(f"name{i}"), F.lit("Unknown")).alias(f"item{i}"))
        cols.append(F.lit(None).cast("double").alias(f"purchase_time{i}"))
    return named.select(*cols)


def build_champ_stats(docs: DataFrame) -> DataFrame:
    src = champion_sources(docs)

    def zero(field: str) -> Column:
        return F.coalesce(F.col(f"src.{field}"), F.lit(0)).cast("bigint")

    return src.select(
        "match_id",
        F.col("src.championName").alias("champ_name"),
        zero("goldEarned").alias("gold_earned"),
        zero("kills").alias("kills"),
        zero("deaths").alias("deaths"),
        zero("assists").alias("assists"),
        total_cs(F.col("src.totalMinionsKilled"), F.col("src.neutralMinionsKilled")).cast("bigint").alias("cs"),
        zero("visionScore").alias("vision_score"),
    )


def participant_rows(docs: DataFrame) -> DataFrame:
    """One typed row per participant of each loaded match, in list order.

    Keeps fields the stored tables drop (damage, all perks, raw counts);
    absent values stay NULL here.
    """
    p = F.col("p")
    styles = p.getField("perks").getField("styles")

    def perks(i: int) -> Column:
        return F.transform(F.get(styles, i).getField("selections"), lambda s: s["perk"])

    return docs.select("match_id", F.posexplode(F.col("info.participants")).alias("pos", "p")).select(
        "match_id",
        F.col("pos").cast("int").alias("pos"),
        p["puuid"].alias("puuid"),
        p["championName"].alias("champion_name"),
        p["teamId"].alias("team_id"),
        p["lane"].alias("lane"),
        p["win"].alias("win"),
        F.array(*[p[f"item{i}"] for i in range(7)]).alias("items"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        p["goldEarned"].alias("gold_earned"),
        p["totalMinionsKilled"].alias("minions"),
        p["neutralMinionsKilled"].alias("neutral_minions"),
        p["visionScore"].alias("vision_score"),
        p["totalDamageDealtToChampions"].alias("damage_to_champions"),
        perks(0).alias("primary_perks"),
        perks(1).alias("secondary_perks"),
    )
