"""Load audits and source-level queries: what landed, what loads, what is
missing, and the lookup dimensions a load uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions import local_wall_time
from gamelake.operators.choice import STATUSES, body_tie_ranks, is_candidate
from gamelake.operators.documents import with_documents
from gamelake.operators.ordering import running_max_before
from gamelake.plans.load import (
    LOADED_TABLES_SQL, QUARANTINE, MatchLoad, backfill, default_store, high_water_mark, new_matches_since, rejected_matches,
)
from gamelake.sources import catalogs
from gamelake.sources.landed import Landed
from gamelake.sources.roster import resolve_roster as resolve_roster_frame
from gamelake.sources.store import TableStore, models_store


def parse_match_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row with its match-level fields parsed (fixed schema)."""
    rows = with_documents(Landed(spark, source_dir).match_payloads)
    info = F.col("info")
    return rows.select(
        "match_id", "fetched_at", "http_status",
        F.col("is_json").alias("parsed"),
        info["gameCreation"].alias("game_creation"),
        info["gameDuration"].alias("game_duration"),
        info["gameMode"].alias("game_mode"),
        info["queueId"].alias("queue_id"),
        info["gameVersion"].alias("game_version"),
        F.size(info["participants"]).alias("_n"),
        info["participants"].isNull().alias("_none"),
    ).select(
        "match_id", "fetched_at", "http_status", "parsed", "game_creation", "game_duration", "game_mode",
        "queue_id", "game_version",
        F.when(F.col("_none"), F.lit(None)).otherwise(F.col("_n")).cast("int").alias("participant_count"),
    )


def chosen_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per match: the earliest JSON status-200 body and fetch counts.

    Ties on ``fetched_at`` go to the smallest body (binary order), then the
    smallest ``requested_for``; bodies are only compared for such ties.
    """
    landed = Landed(spark, source_dir).match_payloads
    ties = body_tie_ranks(landed)
    rows = with_documents(landed).join(ties, ["match_id", "fetched_at", "body_hash"], "left")
    usable = is_candidate("http_status", F.col("body_chars")) & F.col("is_json")
    order = F.struct("fetched_at", F.coalesce("tie_rank", F.lit(0)), "requested_for")
    per = rows.groupBy("match_id").agg(
        F.min_by(F.struct("fetched_at", "requested_for"), F.when(usable, order)).alias("c"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("http_status") != 200).alias("failed_rows"),
        F.count_distinct(F.when(F.col("body_chars").isNotNull(), F.col("body_hash"))).alias("distinct_bodies"),
    )
    return per.select(
        "match_id",
        F.col("c.fetched_at").alias("chosen_fetched_at"),
        F.col("c.requested_for").alias("requested_for"),
        "landed_rows", "failed_rows", "distinct_bodies",
    )


def backfill_match_tables(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Load everything once into a table store; per-match outcome rows."""
    load = MatchLoad.from_landed(spark, source_dir)
    store = store or default_store(spark, "backfill")
    return backfill(load, store)


def quarantine_payloads(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantined matches with the reason and the landed row that gave it, stored as table ``quarantine``."""
    choice = MatchLoad.from_landed(spark, source_dir).choice
    return (store or models_store(spark)).publish_table(QUARANTINE, rejected_matches(choice))


def load_summary_frame(choice: DataFrame) -> DataFrame:
    """Matches and landed rows per status, all three statuses always present."""
    spark = choice.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = choice.groupBy("status").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("landed_rows").alias("landed_rows")
    )
    return statuses.join(counts, "status", "left").select(
        "status",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
    )


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_summary_frame(MatchLoad.from_landed(spark, source_dir).choice)


def participant_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return MatchLoad.from_landed(spark, source_dir).participant_rows()


def tracked_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    return MatchLoad.from_landed(spark, source_dir).tracked_players()


def resolve_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Landed(spark, source_dir)
    return resolve_roster_frame(landed.roster, landed.accounts)


def _tracked_ids(landed: Landed) -> DataFrame:
    return resolve_roster_frame(landed.roster, landed.accounts).where(F.col("puuid").isNotNull()).select("puuid").distinct()


def _usable_ids(payloads: DataFrame) -> DataFrame:
    return payloads.where(is_candidate()).select("match_id").distinct()


def recent_match_ids(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` ids of each tracked player's history lists."""
    landed = Landed(spark, source_dir)
    hist = landed.match_history.join(_tracked_ids(landed), "puuid", "left_semi")
    listed = hist.select("puuid", "fetched_at", F.explode(F.slice("match_ids", 1, n)).alias("match_id"))
    firsts = listed.groupBy("puuid", "match_id").agg(F.min("fetched_at").alias("first_listed_at"))
    usable = _usable_ids(landed.match_payloads).withColumn("landed", F.lit(True))
    return firsts.join(usable, "match_id", "left").select(
        "puuid", "match_id", "first_listed_at", F.coalesce("landed", F.lit(False)).alias("landed")
    )


def missing_payloads_frame(history: DataFrame, payloads: DataFrame, tracked_ids: DataFrame) -> DataFrame:
    hist = history.join(tracked_ids, "puuid", "left_semi")
    listed = hist.select("puuid", "fetched_at", F.explode("match_ids").alias("match_id"))
    firsts = listed.groupBy("puuid", "match_id").agg(F.min("fetched_at").alias("first_listed_at"))
    missing = firsts.join(_usable_ids(payloads), "match_id", "left_anti")
    failed = payloads.where(F.col("http_status") != 200).groupBy("match_id").agg(F.count(F.lit(1)).alias("failed_fetches"))
    return missing.join(failed, "match_id", "left").select(
        "puuid", "match_id", F.coalesce("failed_fetches", F.lit(0)).alias("failed_fetches"), "first_listed_at"
    )


def missing_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """History ids never landed as a usable payload, to fetch again."""
    landed = Landed(spark, source_dir)
    return missing_payloads_frame(landed.match_history, landed.match_payloads, _tracked_ids(landed))


def latest_item_catalog_version(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = Landed(spark, source_dir)
    return catalogs.latest_item_catalog_version(landed.patch_versions, landed.item_catalogs)


def item_dimension(spark: SparkSession, source_dir: str, version: str | None = None) -> DataFrame:
    landed = Landed(spark, source_dir)
    chosen = version if version is not None else catalogs.latest_item_catalog_version(
        landed.patch_versions, landed.item_catalogs
    )
    return catalogs.item_dimension(landed.item_catalogs, chosen)


def rune_dimension(spark: SparkSession, source_dir: str, version: str = catalogs.DEFAULT_RUNE_VERSION) -> DataFrame:
    return catalogs.rune_dimension(Landed(spark, source_dir).rune_trees, version)


def high_water_mark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return high_water_mark(MatchLoad.from_landed(spark, source_dir).table("matches"))


def new_matches_since_mark(spark: SparkSession, source_dir: str, mark=None) -> DataFrame:
    matches = MatchLoad.from_landed(spark, source_dir).table("matches")
    return new_matches_since(matches, mark).select("match_id", "datetime")


def late_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded matches that landed after a newer match had already landed.

    ``mark_at_arrival`` is the greatest game time among matches whose chosen
    payload was fetched strictly earlier: a running maximum over fetch time.
    """
    load = MatchLoad.from_landed(spark, source_dir)
    rows = load.docs.select("match_id", "fetched_at").join(load.table("matches").select("match_id", "datetime"), "match_id")
    marked = running_max_before(rows, "fetched_at", "datetime", "mark_at_arrival")
    return marked.where(F.col("datetime") <= F.col("mark_at_arrival")).select(
        "match_id", "datetime", "fetched_at", "mark_at_arrival"
    )


def unmapped_catalog_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item and rune ids of loaded matches that the chosen catalogs cannot name."""
    load = MatchLoad.from_landed(spark, source_dir)
    parts = load.participant_rows()
    items = parts.select("match_id", F.explode("items").alias("id")).where(
        F.col("id").isNotNull() & (F.col("id") != 0)
    ).join(load.item_dim.select(F.col("item_id").alias("id")), "id", "left_anti").withColumn("kind", F.lit("item"))
    runes = parts.select(
        "match_id", F.explode(F.array(F.get("primary_perks", 0), F.get("secondary_perks", 0))).alias("id")
    ).where(F.col("id").isNotNull()).select("match_id", F.col("id").cast("bigint").alias("id"))
    runes = runes.join(
        load.rune_dim.select(F.col("rune_id").cast("bigint").alias("id")), "id", "left_anti"
    ).withColumn("kind", F.lit("rune"))
    both = items.select("kind", "id", "match_id").unionByName(runes.select("kind", "id", "match_id"))
    return both.groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("match_id").alias("matches")
    )


def match_local_times(spark: SparkSession, source_dir: str, tz: str = "UTC") -> DataFrame:
    """Game start of every loaded match as wall-clock time in ``tz``."""
    docs = MatchLoad.from_landed(spark, source_dir).docs
    return docs.select("match_id", local_wall_time(F.col("info.gameCreation"), tz).alias("local_datetime"))


# ------------------------------------------------------ expected results in SQL
# DuckDB statements over the landed tables; those after the load's rules
# append to its WITH list (see loaded_tables.sql).

LOAD_SUMMARY_SQL = LOADED_TABLES_SQL + """,
landed_counts AS (SELECT match_id, count(*) AS n FROM match_payloads GROUP BY match_id),
statuses AS (SELECT * FROM (VALUES ('loaded'), ('skipped'), ('quarantined')) v(status))
SELECT s.status, count(o.match_id) AS matches, coalesce(sum(c.n), 0) AS landed_rows
FROM statuses s LEFT JOIN outcome o ON o.status = s.status LEFT JOIN landed_counts c ON c.match_id = o.match_id
GROUP BY s.status
"""

QUARANTINE_PAYLOADS_SQL = LOADED_TABLES_SQL + """
SELECT r.match_id, o.reason, r.fetched_at, r.requested_for, CAST(length(r.body) AS BIGINT) AS body_chars
FROM ranked r JOIN outcome o ON o.match_id = r.match_id
WHERE o.status = 'quarantined' AND r.first_rank = 1
"""

CHOSEN_PAYLOADS_SQL = LOADED_TABLES_SQL + """,
pick AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY (candidate AND is_json) DESC, fetched_at, body, requested_for) AS k
    FROM landed
)
SELECT match_id,
    max(CASE WHEN k = 1 AND candidate AND is_json THEN fetched_at END) AS chosen_fetched_at,
    max(CASE WHEN k = 1 AND candidate AND is_json THEN requested_for END) AS requested_for,
    count(*) AS landed_rows, count(*) FILTER (WHERE http_status <> 200) AS failed_rows,
    count(DISTINCT body) AS distinct_bodies
FROM pick GROUP BY match_id
"""

RESOLVE_ROSTER_SQL = LOADED_TABLES_SQL + """,
pairs AS (
    SELECT name_key, tag_key, count(*) AS entries FROM (
        SELECT
            lower(regexp_replace(game_name, '^[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')) AS name_key,
            lower(regexp_replace(tag_line, '^[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')) AS tag_key
        FROM roster WHERE tag_line IS NOT NULL
    ) GROUP BY ALL
)
SELECT p.name_key, p.tag_key, a.puuid, p.entries
FROM pairs p LEFT JOIN norm_accounts a ON a.name_key = p.name_key AND a.tag_key = p.tag_key
"""

RECENT_MATCH_IDS_SQL = LOADED_TABLES_SQL + """,
listed AS (
    SELECT h.puuid, h.fetched_at, unnest(h.match_ids[1:20]) AS match_id
    FROM match_history h WHERE h.puuid IN (SELECT puuid FROM tracked)
),
usable AS (SELECT DISTINCT match_id FROM match_payloads WHERE http_status = 200 AND body IS NOT NULL)
SELECT l.puuid, l.match_id, min(l.fetched_at) AS first_listed_at, bool_or(u.match_id IS NOT NULL) AS landed
FROM listed l LEFT JOIN usable u ON u.match_id = l.match_id GROUP BY l.puuid, l.match_id
"""

MISSING_PAYLOADS_SQL = LOADED_TABLES_SQL + """,
listed AS (
    SELECT h.puuid, h.fetched_at, unnest(h.match_ids) AS match_id
    FROM match_history h WHERE h.puuid IN (SELECT puuid FROM tracked)
),
firsts AS (SELECT puuid, match_id, min(fetched_at) AS first_listed_at FROM listed GROUP BY ALL)
SELECT f.puuid, f.match_id,
    (SELECT count(*) FROM match_payloads p WHERE p.match_id = f.match_id AND p.http_status <> 200) AS failed_fetches,
    f.first_listed_at
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM match_payloads p WHERE p.match_id = f.match_id AND p.http_status = 200 AND p.body IS NOT NULL)
"""

LATE_PAYLOADS_SQL = LOADED_TABLES_SQL + """,
arrivals AS (SELECT c.match_id, c.fetched_at, m.datetime FROM chosen c JOIN matches m USING (match_id)),
marked AS (
    SELECT a.*, (SELECT max(b.datetime) FROM arrivals b WHERE b.fetched_at < a.fetched_at) AS mark_at_arrival
    FROM arrivals a
)
SELECT match_id, datetime, fetched_at, mark_at_arrival FROM marked WHERE datetime <= mark_at_arrival
"""

TRACKED_PARTICIPANTS_SQL = LOADED_TABLES_SQL + """
SELECT tp.match_id, tp.puuid, CAST(tp.pos AS INTEGER) AS pos, tp.username, tp.pos = r.pos AS is_reference
FROM tracked_parts tp JOIN first_tracked_pos r USING (match_id) WHERE tp.occurrence = 1
"""

LATEST_ITEM_CATALOG_VERSION_SQL = """
WITH latest AS (SELECT versions[1] AS version, fetched_at AS listed_at FROM patch_versions ORDER BY fetched_at DESC LIMIT 1)
SELECT version, listed_at, EXISTS (SELECT 1 FROM item_catalogs c WHERE c.version = latest.version) AS has_catalog FROM latest
"""

ITEM_DIMENSION_SQL = LOADED_TABLES_SQL + """
SELECT d.item_id, d.item_name,
    CAST(json_extract(ic.body, '$.data."' || CAST(d.item_id AS VARCHAR) || '".gold.total') AS BIGINT) AS total_gold
FROM item_dim d JOIN item_catalogs ic ON ic.version = (SELECT version FROM item_version)
"""

RUNE_DIMENSION_SQL = LOADED_TABLES_SQL + """
SELECT rune.id AS rune_id,
    arg_max(rune.name, CAST(tree_id AS BIGINT) * 1000000 + slot * 1000 + rune_pos) AS rune_name,
    arg_max(tree_id, CAST(tree_id AS BIGINT) * 1000000 + slot * 1000 + rune_pos) AS tree_id,
    CAST(arg_max(slot, CAST(tree_id AS BIGINT) * 1000000 + slot * 1000 + rune_pos) AS INTEGER) AS slot
FROM rune_list GROUP BY rune.id
"""

NEW_MATCHES_SINCE_MARK_SQL = LOADED_TABLES_SQL + "SELECT match_id, datetime FROM matches"

MATCH_LOCAL_TIMES_SQL = LOADED_TABLES_SQL + """
SELECT match_id, make_timestamp(info.gameCreation * 1000) AS local_datetime FROM chosen
"""

PARTICIPANT_ROWS_SQL = LOADED_TABLES_SQL + """
SELECT match_id, CAST(pos AS INTEGER) AS pos, p.puuid, p.championName AS champion_name, p.teamId AS team_id,
    p.lane, p.win, [p.item0, p.item1, p.item2, p.item3, p.item4, p.item5, p.item6] AS items,
    p.kills, p.deaths, p.assists, p.goldEarned AS gold_earned, p.totalMinionsKilled AS minions,
    p.neutralMinionsKilled AS neutral_minions, p.visionScore AS vision_score,
    p.totalDamageDealtToChampions AS damage_to_champions,
    list_transform(p.perks.styles[1].selections, lambda s: s.perk) AS primary_perks,
    list_transform(p.perks.styles[2].selections, lambda s: s.perk) AS secondary_perks
FROM parts
"""

UNMAPPED_CATALOG_IDS_SQL = LOADED_TABLES_SQL + """,
item_uses AS (
    SELECT 'item' AS kind, x.id, pa.match_id
    FROM parts pa, LATERAL (SELECT unnest([pa.p.item0, pa.p.item1, pa.p.item2, pa.p.item3, pa.p.item4,
                                           pa.p.item5, pa.p.item6]) AS id) x
    WHERE x.id IS NOT NULL AND x.id <> 0 AND x.id NOT IN (SELECT item_id FROM item_dim)
),
rune_uses AS (
    SELECT 'rune' AS kind, CAST(x.id AS BIGINT) AS id, pa.match_id
    FROM parts pa, LATERAL (SELECT unnest([pa.p.perks.styles[1].selections[1].perk,
                                           pa.p.perks.styles[2].selections[1].perk]) AS id) x
    WHERE x.id IS NOT NULL AND x.id NOT IN (SELECT rune_id FROM rune_dim)
)
SELECT kind, id, count(*) AS occurrences, count(DISTINCT match_id) AS matches
FROM (SELECT * FROM item_uses UNION ALL SELECT * FROM rune_uses) GROUP BY kind, id
"""

PARSE_MATCH_PAYLOADS_SQL = LOADED_TABLES_SQL + """,
every_row AS (
    SELECT match_id, fetched_at, http_status, is_json,
        CASE WHEN is_json THEN try(json_transform(CASE WHEN is_json THEN body ELSE '{}' END,
            '{"info": {"gameCreation": "BIGINT", "gameDuration": "BIGINT", "gameMode": "VARCHAR",
              "queueId": "INTEGER", "gameVersion": "VARCHAR", "participants": ["JSON"]}}')).info END AS info
    FROM landed
)
SELECT match_id, fetched_at, http_status, is_json AS parsed,
    info.gameCreation AS game_creation, info.gameDuration AS game_duration, info.gameMode AS game_mode,
    info.queueId AS queue_id, info.gameVersion AS game_version,
    CAST(len(info.participants) AS INTEGER) AS participant_count
FROM every_row
"""
