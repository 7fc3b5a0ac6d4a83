"""Roster resolution: typed names and tags to account ids.

People type roster entries by hand, with stray spaces (tabs, no-break and
ideographic spaces included) and any case.  Names and tags are compared
after trimming that white space and lower-casing; inner spaces and accents
still matter.  A roster entry without a tag never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.functions import normalize_name


def _keyed_roster(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("tag_line").isNotNull()).select(
        normalize_name("game_name").alias("name_key"),
        normalize_name("tag_line").alias("tag_key"),
    )


def _keyed_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "puuid",
        normalize_name("game_name").alias("name_key"),
        normalize_name("tag_line").alias("tag_key"),
    )


def resolve_roster(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per distinct normalized roster pair and matching account.

    A pair matching no account gives one row with a NULL ``puuid``.
    ``entries`` counts the roster rows behind the pair.
    Columns: ``name_key, tag_key, puuid, entries``.
    """
    pairs = _keyed_roster(roster).groupBy("name_key", "tag_key").agg(F.count(F.lit(1)).alias("entries"))
    return pairs.join(_keyed_accounts(accounts), ["name_key", "tag_key"], "left").select(
        "name_key", "tag_key", "puuid", "entries"
    )


def tracked_accounts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts the roster tracks: ``puuid, username``.

    ``username`` is the account's own game name, normalized.  Account ids are
    unique, so this has one row per tracked ``puuid``.  The roster side is
    reduced to distinct keys before the join, so repeated entries cost nothing.
    """
    keys = _keyed_roster(roster).distinct()
    return (
        _keyed_accounts(accounts)
        .join(keys, ["name_key", "tag_key"], "left_semi")
        .select("puuid", F.col("name_key").alias("username"))
    )
