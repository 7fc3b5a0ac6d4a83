"""One payload per match: validation, choice and load outcome.

A match may land many times (re-fetches, a fetch per tracked player, exact
repeats, failed fetches).  Every status-200 row with a body is a candidate.
A candidate is *valid* when its body is a JSON object with the required
fields and at least one tracked participant, every tracked participant
having a result (``win``) and a ``lane``.

Per match:

* ``loaded``      -- from the earliest-fetched valid body (ties: smallest body)
* ``skipped``     -- no candidate at all (only failed fetches or empty bodies)
* ``quarantined`` -- candidates but none valid; the reason comes from the
  earliest-fetched candidate, the first of ``bad_json``, ``missing_field``,
  ``no_tracked_player``, ``tracked_missing_field`` that applies.

Plan shape: bodies are parsed once; a narrow side computes, per match, the
tracked participants of every candidate (a join with the tracked accounts on
``puuid``) and the rare body-order tie-breaks; both sides meet in one
``match_id``-partitioned join followed by a single aggregate on the same key,
so the parsed documents cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.operators.documents import missing_required, with_documents

REASONS = ("bad_json", "missing_field", "no_tracked_player", "tracked_missing_field")
STATUSES = ("loaded", "skipped", "quarantined")


def is_candidate(http_status: Column | str = "http_status", body: Column | str = "body") -> Column:
    s = F.col(http_status) if isinstance(http_status, str) else http_status
    b = F.col(body) if isinstance(body, str) else body
    return (s == 200) & b.isNotNull()


_TIE_SCHEMA = "match_id string, fetched_at timestamp, body_hash bigint, tie_rank int"


def body_tie_ranks(landed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rank of each distinct candidate body among bodies fetched at the same instant.

    Only ``(match_id, fetched_at)`` groups holding two or more different
    bodies are returned (rare; found with one min/max aggregate of body
    hashes).  Only their bodies are read again, and ordered by binary text
    order.  With ``parsed`` (materialized documents carrying ``body_hash``)
    the check reads no body at all, and when no such group exists the bodies
    are not read a second time.  Columns: ``match_id, fetched_at, body_hash,
    tie_rank`` (0-based).
    """
    if parsed is not None:
        cands = parsed.where(is_candidate("http_status", F.col("body_chars"))).select("match_id", "fetched_at", "body_hash")
    else:
        cands = landed.where(is_candidate()).select("match_id", "fetched_at", F.xxhash64("body").alias("body_hash"))
    tied = (
        cands.groupBy("match_id", "fetched_at")
        .agg(F.min("body_hash").alias("lo"), F.max("body_hash").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("match_id", "fetched_at")
    )
    if parsed is not None and tied.limit(1).count() == 0:
        return landed.sparkSession.createDataFrame([], _TIE_SCHEMA)
    bodies = (
        landed.where(is_candidate())
        .join(tied, ["match_id", "fetched_at"], "left_semi")
        .groupBy("match_id", "fetched_at")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("body"), F.xxhash64("body").alias("body_hash")))).alias("b"))
    )
    return bodies.select("match_id", "fetched_at", F.posexplode("b").alias("tie_rank", "x")).select(
        "match_id", "fetched_at", F.col("x.body_hash").alias("body_hash"), F.col("tie_rank").cast("int")
    )


def choose_payloads(landed: DataFrame, tracked: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per match: outcome, counts and the chosen document.

    ``landed`` has the ``match_payloads`` columns; ``tracked`` is
    ``puuid, username``.  ``parsed`` may pass ``with_documents(landed)``
    already materialized.  Returns one row per distinct ``match_id``:

    ``match_id, status, reason, landed_rows, failed_rows, chosen, first``

    where ``chosen`` (NULL unless loaded) holds ``fetched_at, requested_for,
    body_chars, body_hash, info, tracked`` (``tracked``: every tracked participant of the
    chosen body as ``pos, puuid, username``, sorted by ``pos``) and ``first``
    holds ``reason, fetched_at, requested_for, body_chars, body_hash`` of the
    earliest-fetched candidate.
    """
    rows = parsed if parsed is not None else with_documents(landed)
    rows = rows.withColumn("candidate", is_candidate("http_status", F.col("body_chars")))

    # Narrow side: tracked participants of every JSON candidate.
    parts = rows.where(F.col("candidate") & F.col("is_json")).select(
        "match_id", "fetched_at", "body_hash",
        F.posexplode("info.participants").alias("pos", "p"),
    )
    tracked_parts = parts.select(
        "match_id", "fetched_at", "body_hash", "pos",
        F.col("p.puuid").alias("puuid"),
        (F.col("p.win").isNotNull() & F.col("p.lane").isNotNull()).alias("complete"),
    ).join(tracked, "puuid")
    ties = body_tie_ranks(landed, parsed)
    aux = tracked_parts.select(
        "match_id",
        F.struct("fetched_at", "body_hash", "pos", "puuid", "username", "complete").alias("t"),
        F.lit(None).cast("struct<fetched_at:timestamp,body_hash:bigint,tie_rank:int>").alias("tie"),
    ).unionByName(
        ties.select(
            "match_id",
            F.lit(None).cast(
                "struct<fetched_at:timestamp,body_hash:bigint,pos:int,puuid:string,username:string,complete:boolean>"
            ).alias("t"),
            F.struct("fetched_at", "body_hash", F.col("tie_rank").cast("int").alias("tie_rank")).alias("tie"),
        )
    )
    per_match = aux.groupBy("match_id").agg(
        F.collect_set("t").alias("tracked_all"), F.collect_set("tie").alias("ties_all")
    )

    joined = rows.join(per_match, "match_id", "left")

    def same_row(x: Column) -> Column:
        return (x.getField("fetched_at") == F.col("fetched_at")) & (x.getField("body_hash") == F.col("body_hash"))

    mine = F.array_sort(F.filter(F.coalesce("tracked_all", F.array()), same_row))
    tie_rank = F.coalesce(F.get(F.filter(F.coalesce("ties_all", F.array()), same_row), 0).getField("tie_rank"), F.lit(0))
    joined = joined.select(
        "match_id", "fetched_at", "requested_for", "http_status", "body_chars", "body_hash", "candidate", "info",
        F.transform(mine, lambda t: F.struct(t["pos"].alias("pos"), t["puuid"].alias("puuid"), t["username"].alias("username"))).alias("tracked"),
        F.forall(mine, lambda t: t["complete"]).alias("tracked_complete"),
        tie_rank.alias("tie_rank"),
        F.size(mine).alias("n_tracked"),
        F.col("is_json"),
    )
    reason = (
        F.when(~F.col("candidate"), F.lit(None))
        .when(~F.col("is_json"), F.lit("bad_json"))
        .when(missing_required(F.col("info")), F.lit("missing_field"))
        .when(F.col("n_tracked") == 0, F.lit("no_tracked_player"))
        .when(~F.col("tracked_complete"), F.lit("tracked_missing_field"))
    )
    joined = joined.withColumn("reason", reason)
    order = F.struct("fetched_at", "tie_rank", "requested_for")
    valid = F.col("candidate") & F.col("reason").isNull()
    per = joined.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("http_status") != 200).alias("failed_rows"),
        F.max(F.col("candidate").cast("int")).alias("has_candidate"),
        F.min_by(
            F.struct("fetched_at", "requested_for", "body_chars", "body_hash", "info", "tracked"),
            F.when(valid, order),
        ).alias("chosen"),
        F.min_by(
            F.struct("reason", "fetched_at", "requested_for", "body_chars", "body_hash"),
            F.when(F.col("candidate"), order),
        ).alias("first"),
    )
    status = (
        F.when(F.col("chosen").isNotNull(), F.lit("loaded"))
        .when(F.col("has_candidate") == 0, F.lit("skipped"))
        .otherwise(F.lit("quarantined"))
    )
    return per.select(
        "match_id",
        status.alias("status"),
        F.when(status == "quarantined", F.col("first.reason")).alias("reason"),
        "landed_rows",
        "failed_rows",
        "chosen",
        "first",
    )


def outcomes(choice: DataFrame) -> DataFrame:
    """``match_id, status, reason`` per match."""
    return choice.select("match_id", "status", "reason")
