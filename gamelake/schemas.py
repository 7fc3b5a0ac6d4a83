"""Fixed schemas: the landed match document and the five stored tables.

The document schema lists only the fields the loaders and reports read, so
the JSON reader materializes a narrow struct instead of the whole body.
Nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Name of the field ``from_json`` fills with the raw text of a body it could
#: not fully convert.
CORRUPT_FIELD = "_unparsed"

#: The payload fields of one participant that are item slots (item0..item7).
ITEM_FIELDS = [f"item{i}" for i in range(8)]

_SELECTION = T.StructType([T.StructField("perk", T.IntegerType())])
_STYLE = T.StructType(
    [
        T.StructField("style", T.IntegerType()),
        T.StructField("selections", T.ArrayType(_SELECTION)),
    ]
)

# Text fields are read as variants, which remember whether the JSON value was text.
PARTICIPANT_SCHEMA = T.StructType(
    [
        T.StructField("puuid", T.VariantType()),
        T.StructField("championId", T.LongType()),
        T.StructField("championName", T.VariantType()),
        T.StructField("teamId", T.IntegerType()),
        T.StructField("lane", T.VariantType()),
        T.StructField("teamPosition", T.VariantType()),
        T.StructField("win", T.BooleanType()),
        *[T.StructField(name, T.LongType()) for name in ITEM_FIELDS],
        T.StructField("kills", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("assists", T.LongType()),
        T.StructField("goldEarned", T.LongType()),
        T.StructField("totalMinionsKilled", T.LongType()),
        T.StructField("neutralMinionsKilled", T.LongType()),
        T.StructField("visionScore", T.LongType()),
        T.StructField("totalDamageDealtToChampions", T.LongType()),
        T.StructField("perks", T.StructType([T.StructField("styles", T.ArrayType(_STYLE))])),
    ]
)

TEAM_SCHEMA = T.StructType(
    [
        T.StructField("teamId", T.IntegerType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("bans", T.ArrayType(T.StructType([T.StructField("championId", T.LongType())]))),
    ]
)

INFO_SCHEMA = T.StructType(
    [
        T.StructField("gameCreation", T.LongType()),
        T.StructField("gameDuration", T.LongType()),
        T.StructField("gameMode", T.VariantType()),
        T.StructField("queueId", T.IntegerType()),
        T.StructField("gameVersion", T.VariantType()),
        T.StructField("participants", T.ArrayType(PARTICIPANT_SCHEMA)),
        T.StructField("teams", T.ArrayType(TEAM_SCHEMA)),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("info", INFO_SCHEMA),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("requested_for", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("patch_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("game_duration", T.DoubleType()),
        T.StructField("game_mode", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

PLAYER_INFO = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("username", T.StringType(), False),
        T.StructField("team_id", T.StringType()),
        T.StructField("player_champ", T.StringType()),
        T.StructField("opposing_champ", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("lane_played", T.StringType()),
    ]
)

CHAMPS = T.StructType(
    [T.StructField("match_id", T.StringType(), False)]
    + [T.StructField(f"friend_champ{i}", T.StringType()) for i in range(1, 6)]
    + [T.StructField(f"enemy_champ{i}", T.StringType()) for i in range(1, 6)]
)

ITEMS = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("champ_name", T.StringType(), False),
        T.StructField("primary_rune", T.StringType()),
        T.StructField("secondary_rune", T.StringType()),
    ]
    + [
        field
        for i in range(1, 9)
        for field in (
            T.StructField(f"item{i}", T.StringType()),
            T.StructField(f"purchase_time{i}", T.DoubleType()),
        )
    ]
)

CHAMP_STATS = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("champ_name", T.StringType(), False),
        T.StructField("gold_earned", T.LongType()),
        T.StructField("kills", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("assists", T.LongType()),
        T.StructField("cs", T.LongType()),
        T.StructField("vision_score", T.LongType()),
    ]
)

#: The five stored tables, in the order a load writes them (``matches`` last,
#: so the high-water mark never passes a half-written batch).
TABLES = {
    "player_info": PLAYER_INFO,
    "champs": CHAMPS,
    "items": ITEMS,
    "champ_stats": CHAMP_STATS,
    "matches": MATCHES,
}

#: Declared key of each stored table.
TABLE_KEYS = {
    "matches": ["match_id"],
    "player_info": ["match_id", "username"],
    "champs": ["match_id"],
    "items": ["match_id", "champ_name"],
    "champ_stats": ["match_id", "champ_name"],
}

OUTCOMES = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("reason", T.StringType()),
    ]
)
