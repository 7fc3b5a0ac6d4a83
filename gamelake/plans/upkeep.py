"""Corrections of stored tables, and an export that is refreshed patch by patch."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.operators import normalize
from gamelake.operators.lookup import lookup_names
from gamelake.plans.load import LOADED_TABLES_SQL, MatchLoad, backfill, default_store
from gamelake.session import cut_lineage
from gamelake.sources.store import TableStore, matching_paths

#: Lane opponents by recorded lane and by team position, in SQL.
CORRECT_LANE_OPPONENTS_SQL = LOADED_TABLES_SQL + """
SELECT pi.match_id, pi.username, nullif(ft.p.teamPosition, '') AS position, pi.opposing_champ AS old_opponent,
    CASE WHEN nullif(ft.p.teamPosition, '') IS NULL THEN pi.opposing_champ
         ELSE coalesce((SELECT o.p.championName FROM parts o
                        WHERE o.match_id = ft.match_id AND o.p.teamPosition = ft.p.teamPosition
                          AND o.p.teamId <> ft.p.teamId AND o.p.puuid <> ft.p.puuid
                        ORDER BY o.pos LIMIT 1), 'Unknown') END AS new_opponent
FROM player_info pi JOIN first_tracked ft ON ft.match_id = pi.match_id AND ft.username = pi.username AND ft.user_rank = 1
"""


# ---------------------------------------------------------------- corrections


def correct_lane_opponents(load: MatchLoad, store: TableStore) -> DataFrame:
    """Store lane opponents by team position in ``player_info``, where the position is known.

    The recorded lane is missing or shared by two players in many games.  Returns
    ``match_id, username, position, old_opponent, new_opponent``.
    """
    me = F.col("me")
    found = cut_lineage(
        normalize.player_rows(load.docs).select(
            "match_id", "username", F.when(me["teamPosition"] != "", me["teamPosition"]).alias("position"),
            F.col("opposing_champ").alias("old_opponent"),
            F.coalesce(normalize.position_opponent(F.col("parts"), me), "opposing_champ").alias("new_opponent"),
        )
    )
    stored = store.read("player_info")
    joined = stored.join(found, ["match_id", "username"], "left")
    corrected = joined.withColumn("opposing_champ", F.coalesce("new_opponent", "opposing_champ"))
    store.overwrite("player_info", corrected.select(*stored.columns))
    return found


def rename_items(load: MatchLoad, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Give the items in stored table ``items`` their names in ``catalog`` (``item_id, item_name``).

    The ids come from the landed matches.  An id without a name in the catalog keeps
    its stored name.  Returns what changed: ``item_id, old_name, new_name, slots, matches``.
    """
    stored = store.read("items")
    slots = range(1, 9)
    known = stored.join(normalize.item_ids(load.docs).drop("primary_id", "secondary_id"), ["match_id", "champ_name"], "left")
    named = lookup_names(known, catalog, "item_id", "item_name", {f"new{i}": F.col(f"id{i}") for i in slots})
    changes = F.array(*[
        F.struct(F.col(f"id{i}").alias("item_id"), F.col(f"item{i}").alias("old_name"), F.col(f"new{i}").alias("new_name"))
        for i in slots
    ])
    renamed = cut_lineage(
        named.withColumn("changes", F.filter(changes, lambda c: ~c["new_name"].eqNullSafe(c["old_name"]) & c["new_name"].isNotNull()))
        .withColumns({f"item{i}": F.coalesce(f"new{i}", f"item{i}") for i in slots})
        .select(*stored.columns, "changes")
    )
    changed = renamed.select("match_id", F.explode("changes").alias("c")).groupBy("c.item_id", "c.old_name", "c.new_name").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("match_id").alias("matches")
    )
    if not changed.isEmpty():
        store.overwrite("items", renamed.drop("changes"))
    return changed


# ---------------------------------------------------------------- export by patch


def _folders(spark: SparkSession, export_dir: str) -> dict[str, str]:
    """The newest complete folder of each patch, by folder name."""
    complete = {os.path.dirname(p) for p in matching_paths(spark, os.path.join(export_dir, "v*", "_SUCCESS"))}
    found = sorted(matching_paths(spark, os.path.join(export_dir, "v*", "patch=*")))
    return {os.path.basename(p): p for p in found if os.path.dirname(p) in complete}


def read_export(spark: SparkSession, export_dir: str) -> DataFrame | None:
    """The rows of an export written by :func:`refresh_export`; None if there is none."""
    folders = _folders(spark, export_dir)
    return spark.read.parquet(*folders.values()) if folders else None


def _contents(rows: DataFrame, suffix: str) -> DataFrame:
    """Number of rows and a sum of row hashes for each patch; the order of rows has no effect."""
    # The hash passes over nulls, so where they are is hashed too.
    values: list[Column] = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    return rows.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"),
        F.sum(F.xxhash64(*values).cast("decimal(20,0)")).alias(f"hash_{suffix}"),
    )


def refresh_export(wide: DataFrame, export_dir: str) -> DataFrame:
    """Bring the export in ``export_dir`` up to date with ``wide``, writing only patches whose rows changed.

    Each run writes its patches to a new folder ``v*`` with one sub-folder for each patch, and
    a patch is read from its newest complete folder.  So files of other patches stay as they
    are, and a run that stops half-way changes nothing.  Column ``patch_id`` is kept inside the
    files as text, since readers take folder names such as ``31.10`` for numbers.

    Returns ``patch_id, rows_before, rows_after, rewritten`` for each patch of the export.
    """
    spark = wide.sparkSession
    held = read_export(spark, export_dir)
    before = _contents(held if held is not None else wide.limit(0), "before").withColumnRenamed("patch_id", "old_id")
    both = _contents(wide, "after").join(before, F.col("patch_id").eqNullSafe(F.col("old_id")), "full")
    patch = F.coalesce("patch_id", "old_id")
    compared = cut_lineage(
        both.select(
            patch.alias("patch_id"), F.coalesce(F.concat(F.lit("p"), patch), F.lit("none")).alias("patch"),
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
            (~(F.col("rows_before").eqNullSafe(F.col("rows_after")) & F.col("hash_before").eqNullSafe(F.col("hash_after")))).alias("rewritten"),
        )
    )
    changed = compared.where("rewritten")
    if not changed.isEmpty():
        runs = matching_paths(spark, os.path.join(export_dir, "v*"))
        number = max((int(os.path.basename(r)[1:].split("-")[0]) for r in runs), default=-1) + 1
        target = os.path.join(export_dir, f"v{number:010d}-{uuid.uuid4().hex[:8]}")
        # A patch that has lost all of its rows gets an empty file.
        gone = {r.patch_id for r in changed.where("rows_after = 0 AND rows_before > 0").select("patch_id").collect()}
        for name, folder in _folders(spark, export_dir).items() if gone else ():
            first = spark.read.parquet(folder).select("patch_id").first()
            if first is not None and first.patch_id in gone:
                wide.limit(0).write.parquet(os.path.join(target, name))
        rows = wide.withColumn("patch", F.coalesce(F.concat(F.lit("p"), "patch_id"), F.lit("none")))
        rows = rows.join(changed.select("patch"), "patch", "left_semi")
        # Rebalancing gives each patch few files and splits large patches over several tasks.
        rows.hint("rebalance", "patch").write.mode("append").partitionBy("patch").parquet(target)
    return compared.where("rows_after > 0").select("patch_id", "rows_before", "rows_after", "rewritten")


# ---------------------------------------------------------------- jobs


def correct_lane_opponents_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the match tables, then correct the lane opponents in them."""
    load, store = MatchLoad.from_landed(spark, source_dir), store or default_store(spark, "opponents")
    backfill(load, store)
    return correct_lane_opponents(load, store)
