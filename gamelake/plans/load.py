"""Loading landed match payloads into the five match tables.

:class:`MatchLoad` is the lazy description of one load: tracked accounts,
the per-match choice, and the five tables as DataFrames.  Nothing is written
until :func:`backfill` or :func:`incremental_load` is called, so reports can
also run straight off a ``MatchLoad`` without a store.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.operators import normalize
from gamelake.operators.choice import choose_payloads, outcomes
from gamelake.operators.documents import with_documents
from gamelake.schemas import TABLES
from gamelake.session import cut_lineage, scratch_path
from gamelake.sources.catalogs import DEFAULT_RUNE_VERSION, item_dimension, latest_item_catalog_version, rune_dimension
from gamelake.sources.landed import Landed
from gamelake.sources.roster import tracked_accounts
from gamelake.sources.store import TableStore

#: The load rules in plain SQL (DuckDB dialect): a WITH list ending in the
#: five tables and ``outcome``.  Tests use it as the expected result.
LOADED_TABLES_SQL = Path(__file__).with_name("loaded_tables.sql").read_text()

OUTCOMES_SQL = LOADED_TABLES_SQL + "SELECT match_id, status, reason FROM outcome"
MATCHES_SQL = LOADED_TABLES_SQL + "SELECT * FROM matches"
PLAYER_INFO_SQL = LOADED_TABLES_SQL + "SELECT * FROM player_info"
CHAMPS_SQL = LOADED_TABLES_SQL + "SELECT * FROM champs"
ITEMS_SQL = LOADED_TABLES_SQL + "SELECT * FROM items"
CHAMP_STATS_SQL = LOADED_TABLES_SQL + "SELECT * FROM champ_stats"
HIGH_WATER_MARK_SQL = LOADED_TABLES_SQL + "SELECT max(datetime) AS mark, count(*) AS matches FROM matches"


#: Table of rejected matches, beside the five match tables.
QUARANTINE = "quarantine"


@dataclass
class MatchLoad:
    """One load of landed payloads (any subset of ``match_payloads`` rows)."""

    payloads: DataFrame
    accounts: DataFrame
    roster: DataFrame
    item_catalogs: DataFrame
    patch_versions: DataFrame
    rune_trees: DataFrame
    rune_version: str = DEFAULT_RUNE_VERSION
    materialize: bool = True
    #: Already parsed rows of ``payloads`` (``with_documents`` output), if kept.
    parsed_rows: DataFrame | None = None

    @classmethod
    def from_landed(cls, spark: SparkSession, source_dir: str, payloads: DataFrame | None = None, **kw) -> "MatchLoad":
        landed = Landed(spark, source_dir)
        return cls(
            payloads=payloads if payloads is not None else landed.match_payloads,
            accounts=landed.accounts,
            roster=landed.roster,
            item_catalogs=landed.item_catalogs,
            patch_versions=landed.patch_versions,
            rune_trees=landed.rune_trees,
            **kw,
        )

    @cached_property
    def tracked(self) -> DataFrame:
        """``puuid, username`` of tracked accounts."""
        return tracked_accounts(self.roster, self.accounts)

    @cached_property
    def parsed(self) -> DataFrame:
        """Landed rows with their parsed documents (bodies parsed once).

        JSON parsing is the costliest step per row.  When the landed files
        give fewer scan splits than the cluster has cores (a few large row
        groups), the rows are first spread round-robin so every core parses;
        a large landing area already has enough splits and is parsed in place.
        """
        if self.parsed_rows is not None:
            return self.parsed_rows
        payloads = self.payloads
        cores = payloads.sparkSession.sparkContext.defaultParallelism
        if payloads.rdd.getNumPartitions() < cores:
            payloads = payloads.repartition(cores)
        parsed = with_documents(payloads)
        return cut_lineage(parsed) if self.materialize else parsed

    @cached_property
    def choice(self) -> DataFrame:
        """Per-match outcome and chosen document; materialized once, since the
        outcomes and all five tables read it."""
        choice = choose_payloads(self.payloads, self.tracked, self.parsed)
        return cut_lineage(choice) if self.materialize else choice

    @cached_property
    def outcomes(self) -> DataFrame:
        return outcomes(self.choice)

    @cached_property
    def docs(self) -> DataFrame:
        return normalize.loaded_documents(self.choice)

    @cached_property
    def item_dim(self) -> DataFrame:
        version = latest_item_catalog_version(self.patch_versions, self.item_catalogs)
        return item_dimension(self.item_catalogs, version)

    @cached_property
    def rune_dim(self) -> DataFrame:
        return rune_dimension(self.rune_trees, self.rune_version)

    def table(self, name: str, compat: bool = False) -> DataFrame:
        """One of the five tables, built from the chosen documents."""
        builders = {
            "matches": lambda: normalize.build_matches(self.docs),
            "player_info": lambda: normalize.build_player_info(self.docs),
            "champs": lambda: normalize.build_champs(self.docs),
            "items": lambda: normalize.build_items(self.docs, self.item_dim, self.rune_dim, compat),
            "champ_stats": lambda: normalize.build_champ_stats(self.docs),
        }
        df = builders[name]()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def participant_rows(self) -> DataFrame:
        return normalize.participant_rows(self.docs)

    def tracked_players(self) -> DataFrame:
        return normalize.tracked_players(self.docs)


def write_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Append new-keyed rows of each table, ``matches`` last."""
    store.create_tables()
    for name in TABLES:
        store.append_new(name, tables[name])


def rejected_matches(decided: DataFrame) -> DataFrame:
    """Quarantined matches with the reason and the landed row that gave it."""
    first = [F.col(f"first.{c}").alias(c) for c in ("fetched_at", "requested_for", "body_chars")]
    return decided.where(F.col("status") == "quarantined").select("match_id", "reason", *first)


def write_quarantine(store: TableStore, decided: DataFrame) -> None:
    """Bring table ``quarantine`` up to date with a load: one row for each rejected match that is not stored.

    A match leaves it once a load stores the match.  Of several loads that reject
    a match, the earliest-fetched body gives the reason.
    """
    rejected = rejected_matches(decided)
    if store.exists(QUARANTINE):
        both = store.read(QUARANTINE).withColumn("known", F.lit(True)).unionByName(rejected.withColumn("known", F.lit(False)))
        row = F.struct(*rejected.columns[1:])
        rejected = both.groupBy("match_id").agg(F.min_by(row, F.struct("fetched_at", "known")).alias("row")).select("match_id", "row.*")
    store.overwrite(QUARANTINE, rejected.join(store.read("matches").select("match_id"), "match_id", "left_anti"))


def backfill(load: MatchLoad, store: TableStore) -> DataFrame:
    """Load every landed match into ``store`` once; return per-match outcomes.

    Running it again adds no rows: each table only receives rows whose
    declared key it does not hold yet.
    """
    write_tables(store, load.tables())
    write_quarantine(store, load.choice)
    return load.outcomes


def high_water_mark(matches: DataFrame) -> DataFrame:
    """One row: ``mark`` (greatest ``datetime``, NULL when empty) and ``matches``."""
    return matches.agg(F.max("datetime").alias("mark"), F.count(F.lit(1)).alias("matches"))


def new_matches_since(matches: DataFrame, mark) -> DataFrame:
    """Matches strictly newer than ``mark`` (a literal, Column or None)."""
    if mark is None:
        return matches
    return matches.where(F.col("datetime") > F.lit(mark).cast("timestamp_ntz"))


def incremental_load(load: MatchLoad, store: TableStore) -> DataFrame:
    """Scheduled load: append valid matches newer than the stored mark.

    The mark is read from ``matches`` before the run; matches at or before it
    are dropped, and ids already stored are never loaded twice.  Returns
    ``match_id, datetime`` of the matches this run loads.
    """
    store.create_tables()
    mark = high_water_mark(store.read("matches")).first()["mark"]
    stored_ids = store.read("matches").select("match_id")
    new = new_matches_since(load.table("matches"), mark).join(stored_ids, "match_id", "left_anti")
    # Freeze the set of new matches before any table changes.
    target = scratch_path(load.payloads.sparkSession, "incremental-new")
    new.select("match_id", "datetime").write.parquet(target)
    new_ids = load.payloads.sparkSession.read.parquet(target)
    keep = new_ids.select("match_id")
    write_tables(store, {name: df.join(keep, "match_id", "left_semi") for name, df in load.tables().items()})
    write_quarantine(store, load.choice)
    return new_ids


def rebuild(load: MatchLoad, store: TableStore) -> DataFrame:
    """Empty the five tables and load everything anew: ``table_name, rows_deleted, rows_loaded``."""
    store.create_tables()
    held = {name: store.read(name).count() for name in TABLES}
    for name in TABLES:
        store.truncate(name)
    backfill(load, store)
    rows = [(name, held[name], store.read(name).count()) for name in TABLES]
    return load.payloads.sparkSession.createDataFrame(rows, "table_name string, rows_deleted long, rows_loaded long")


def matches_of_new_players(load: MatchLoad, tracked_before: DataFrame) -> DataFrame:
    """Ids of landed matches with a tracked player who is not in ``tracked_before`` (``puuid``)."""
    added = load.tracked.join(tracked_before, "puuid", "left_anti")
    seats = load.parsed.select("match_id", F.explode("info.participants.puuid").alias("puuid"))
    return seats.join(added, "puuid", "left_semi").select("match_id").distinct()


def reload_matches(load: MatchLoad, changed: DataFrame, store: TableStore) -> None:
    """Decide the matches of ``changed`` (stored ids) anew from everything landed for them.

    Their rows in the five tables and the quarantine are replaced; those of all other matches stay.
    """
    part = replace(
        load,
        payloads=load.payloads.join(changed, "match_id", "left_semi"),
        parsed_rows=load.parsed.join(changed, "match_id", "left_semi"),
    )
    new = {QUARANTINE: rejected_matches(part.choice)} | part.tables()
    for name, rows in new.items():
        kept = store.read(name).join(changed, "match_id", "left_anti") if store.exists(name) else rows.limit(0)
        store.overwrite(name, kept.unionByName(rows))


def retry_quarantined(load: MatchLoad, arrived: DataFrame, tracked_before: DataFrame, store: TableStore) -> DataFrame:
    """Take in new payloads and roster entries, and bring the quarantine up to date.

    ``load`` has everything landed so far, ``arrived`` the payload rows that came since the
    last load, and ``tracked_before`` the accounts (``puuid``) that it knew.  Tables and
    quarantine end as after one load of everything.  Returns a row for each match that is or
    was in quarantine: ``match_id, reason_before, reason_after, loaded``.
    """
    before = cut_lineage(store.read(QUARANTINE).select("match_id", F.col("reason").alias("reason_before")))
    changed = cut_lineage(arrived.select("match_id").union(matches_of_new_players(load, tracked_before)).distinct())
    if not changed.isEmpty():
        reload_matches(load, changed, store)
    after = store.read(QUARANTINE).select("match_id", F.col("reason").alias("reason_after"))
    stored = store.read("matches").select("match_id", F.lit(True).alias("stored"))
    return before.join(after, "match_id", "full").join(stored, "match_id", "left").select(
        "match_id", "reason_before", "reason_after", F.coalesce("stored", F.lit(False)).alias("loaded")
    )


def add_players(load: MatchLoad, tracked_before: DataFrame, store: TableStore) -> DataFrame:
    """Bring stored tables up to date after the roster grew.

    ``load`` has the whole roster, ``tracked_before`` the accounts (``puuid``) that
    the stored rows were built with.  Only matches with a newly tracked player are
    built again.  Returns the ``player_info`` rows that are new: ``match_id,
    username, player_champ, match_was_stored``.
    """
    changed = cut_lineage(matches_of_new_players(load, tracked_before))
    players = cut_lineage(store.read("player_info").select("match_id", "username"))
    matches = cut_lineage(store.read("matches").select("match_id", F.lit(True).alias("stored")))
    reload_matches(load, changed, store)
    new = store.read("player_info").join(players, ["match_id", "username"], "left_anti").join(matches, "match_id", "left")
    return new.select("match_id", "username", "player_champ", F.coalesce("stored", F.lit(False)).alias("match_was_stored"))


def default_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new, empty store for one run of a job, its match tables bucketed by
    ``match_id`` into as many buckets as the session's shuffle partitions."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return TableStore(spark, scratch_path(spark, purpose), buckets=buckets)


def _stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Backfill into a new store and read one stored table back."""
    store = default_store(spark, f"load-{name}")
    backfill(MatchLoad.from_landed(spark, source_dir), store)
    return store.read(name)


def load_matches_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "matches")


def load_player_info_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "player_info")


def load_champs_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "champs")


def load_items_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "items")


def load_champ_stats_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "champ_stats")
