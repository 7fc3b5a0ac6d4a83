"""Streaming jobs: tables and reports kept current as payloads land.

Each job runs the streaming load (:mod:`gamelake.streaming.ingest`) and
after every micro-batch refreshes its own result table from the stored
state, so a result read at any time reflects every batch processed so far,
and the final result equals the batch computation over everything landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.operators.rates import rate
from gamelake.plans.analytics import play_sessions
from gamelake.plans.audit import load_summary_frame, missing_payloads_frame
from gamelake.plans.load import LOADED_TABLES_SQL, default_store
from gamelake.plans.reports import champ_winrates, player_matches
from gamelake.sources.landed import Landed
from gamelake.sources.roster import resolve_roster
from gamelake.sources.store import TableStore, matching_paths
from gamelake.streaming.ingest import StreamingLoad, read_landed_stream, run_stream


def _store_and_checkpoint(spark: SparkSession, purpose: str, store: TableStore | None, checkpoint: str | None):
    store = store or default_store(spark, purpose)
    checkpoint = checkpoint or os.path.join(store.root, "_checkpoint")
    return store, checkpoint


def stream_match_ingest(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the five tables current from the landed stream; final outcomes."""
    store, checkpoint = _store_and_checkpoint(spark, "stream-ingest", store, checkpoint)
    return run_stream(spark, source_dir, store, checkpoint, max_files).outcomes()


def _refreshing(name: str, compute):
    def after(state: StreamingLoad, batch_id: int) -> None:
        state.store.overwrite(name, compute(state))

    return after


def _run_refreshing(spark, source_dir, name, compute, store, checkpoint, max_files, before_write=None) -> DataFrame:
    store, checkpoint = _store_and_checkpoint(spark, f"stream-{name}", store, checkpoint)
    state = run_stream(spark, source_dir, store, checkpoint, max_files, _refreshing(name, compute), before_write)
    if not store.exists(name):
        _refreshing(name, compute)(state, -1)
    return store.read(name)


CHAMP_CHANGES = "_champ_changes"


def log_champ_changes(state: StreamingLoad, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Log by how much a batch changes each champion's ranked games and wins.

    Rows that the batch brings count for, stored rows that they replace count
    against.  The log is written before the tables change, and once: a batch that is
    run again may find its own rows stored already.
    """
    target = os.path.join(state.store.path(CHAMP_CHANGES), f"batch={batch_id}")
    if matching_paths(state.spark, os.path.join(target, "_SUCCESS")):
        return

    def counted(players: DataFrame, matches: DataFrame, sign: int) -> DataFrame:
        ranked = player_matches(players, matches).where(F.col("game_mode") == "Ranked")
        return ranked.groupBy("player_champ").agg(
            *[(sign * c).alias(n) for n, c in (("rows", F.count(F.lit(1))), ("games", F.count("win")), ("wins", F.count_if("win")))]
        )

    replaced = [state.store.read(n).join(state.gained, "match_id", "left_semi") for n in ("player_info", "matches")]
    counted(tables["player_info"], tables["matches"], 1).unionByName(counted(*replaced, -1)).write.mode("overwrite").parquet(target)


def champ_winrates_from_changes(state: StreamingLoad) -> DataFrame:
    """Ranked win rates from the logged changes, a few rows for each batch and champion."""
    log = state.store.path(CHAMP_CHANGES)
    done = [os.path.dirname(p) for p in matching_paths(state.spark, os.path.join(log, "batch=*", "_SUCCESS"))]
    if not done:
        return champ_winrates(state.store.read("player_info"), state.store.read("matches"))
    sums = state.spark.read.parquet(*done).groupBy("player_champ").agg(*[F.sum(c).alias(c) for c in ("rows", "games", "wins")])
    return sums.where("rows > 0").select("player_champ", rate(F.col("wins") * F.lit(100), F.col("games")).alias("win_rate_pct"), F.col("games").alias("games_played"))


def stream_champ_winrates(spark, source_dir, store=None, checkpoint=None, max_files=None) -> DataFrame:
    """The ranked champion win-rate table, kept from the changes that each batch makes."""
    return _run_refreshing(
        spark, source_dir, "champ_winrates", champ_winrates_from_changes, store, checkpoint, max_files, log_champ_changes
    )


#: Loaded matches per hour and mode, in SQL over the load's WITH list.
HOURLY_MATCH_COUNTS_SQL = LOADED_TABLES_SQL + """
SELECT date_trunc('hour', datetime) AS window_start, game_mode, count(*) AS matches FROM matches GROUP BY ALL
"""


def hourly_match_counts(matches: DataFrame) -> DataFrame:
    """Loaded matches per hour of game start and game mode."""
    return matches.groupBy(F.date_trunc("hour", F.col("datetime")).cast("timestamp_ntz").alias("window_start"), "game_mode").agg(
        F.count(F.lit(1)).alias("matches")
    )


def stream_hourly_match_counts(spark, source_dir, store=None, checkpoint=None, max_files=None) -> DataFrame:
    """Hourly match counts; late arrivals land in their own hour, none dropped."""
    return _run_refreshing(
        spark, source_dir, "hourly_match_counts",
        lambda s: hourly_match_counts(s.store.read("matches")),
        store, checkpoint, max_files,
    )


def _stream_summary(state: StreamingLoad) -> DataFrame:
    return load_summary_frame(state.summary())


def stream_load_summary(spark, source_dir, store=None, checkpoint=None, max_files=None) -> DataFrame:
    """Running counts of loaded, skipped and quarantined matches."""
    return _run_refreshing(spark, source_dir, "load_summary", _stream_summary, store, checkpoint, max_files)


def stream_player_sessions(spark, source_dir, store=None, checkpoint=None, max_files=None, gap_minutes: int = 30) -> DataFrame:
    """Tracked players' play sessions, re-split as late games arrive."""
    return _run_refreshing(
        spark, source_dir, "player_sessions",
        lambda s: play_sessions(s.store.tables(), gap_minutes),
        store, checkpoint, max_files,
    )


def stream_fetch_queue(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Match ids still to fetch: listed by tracked players' histories, never landed usable.

    History lists and payloads are two streams, each appended to its own log
    in the store (once per batch id); the queue is the history log minus the
    usable payloads, recomputed from both logs.
    """
    store = store or default_store(spark, "stream-fetch-queue")
    root = checkpoint or os.path.join(store.root, "_checkpoint")
    for name in ("match_history", "match_payloads"):
        log = store.path(f"_log_{name}")

        def write(batch: DataFrame, batch_id: int, log=log) -> None:
            path = os.path.join(log, f"batch={batch_id}")
            if not matching_paths(spark, os.path.join(path, "_SUCCESS")):
                batch.write.mode("overwrite").parquet(path)

        stream = read_landed_stream(spark, source_dir, name, max_files)
        if name == "match_payloads":
            # Only whether a fetch is usable matters here; bodies stay out of the log.
            stream = stream.select(
                "match_id", "http_status", F.when(F.col("body").isNotNull(), F.lit("")).alias("body")
            )
        q = stream.writeStream.foreachBatch(write).option(
            "checkpointLocation", os.path.join(root, name)
        ).trigger(availableNow=True).start()
        q.awaitTermination()

    def log_of(name: str) -> DataFrame:
        path = store.path(f"_log_{name}")
        return spark.read.option("basePath", path).parquet(path).drop("batch")

    landed = Landed(spark, source_dir)
    tracked = resolve_roster(landed.roster, landed.accounts).where(F.col("puuid").isNotNull()).select("puuid").distinct()
    return missing_payloads_frame(log_of("match_history"), log_of("match_payloads"), tracked)
