"""Structured Streaming loads of landed match payloads.

A landed-payload stream is processed with ``foreachBatch``.  What earlier
batches decided is kept in a *candidate log*: for each match and batch the
earliest-fetched body and the earliest valid one, with their text, and how many
rows landed.  Rows of several batches merge by taking the earliest again, so a
match's state never needs the other bodies that landed for it:

1. the batch is parsed and decided on its own, and its candidates are logged;
2. they are merged with the earlier ones of the same matches, reading only
   narrow columns of the log buckets those matches fall in (texts only where two
   different bodies share a fetch instant);
3. a match whose best body is in this batch gets its rows in the five tables from
   it.  Where no match had rows before, they are appended, else each table is
   replaced by a new version of itself.

A batch can stop anywhere and be run again: its log folder is written anew, only
earlier batches count as the state before it, tables take no key twice, and a
replaced table changes in one step.  So a stopped stream resumes where it left
off with ``trigger(availableNow=True)`` and ends as one load of everything.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.operators.choice import body_tie_ranks
from gamelake.plans.load import MatchLoad, write_quarantine
from gamelake.session import cut_lineage
from gamelake.sources.landed import landed_path
from gamelake.sources.store import TableStore, matching_paths

CANDIDATE_LOG = "_candidates"

#: Hash buckets of ``match_id`` the candidate log is partitioned by, so a batch
#: reads only the buckets its own matches fall in.
LOG_BUCKETS = 16

CANDIDATES = (
    "match_id string, landed_rows long, failed_rows long, fetched_at timestamp, requested_for string, http_status int,"
    " body_chars long, body_hash long, reason string, body string, bucket int, batch long"
)


def match_bucket(col: str = "match_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LOG_BUCKETS)).cast("int")


def read_landed_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of one landed input.

    ``<source_dir>/<name>.parquet`` may be a folder of files (the usual
    landing layout) or a single file, which is then picked out of
    ``source_dir`` by name.
    """
    path = landed_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    if is_dir:
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(source_dir)


def batch_candidates(choice: DataFrame, payloads: DataFrame) -> DataFrame:
    """The candidates that one batch adds to the log, in its columns but ``batch``.

    One row for each match, and a second where the earliest body is not valid but
    a later one is.  Counts are on the first.
    """
    key = ["fetched_at", "requested_for", "body_hash"]
    first = F.struct(*[F.col(f"first.{c}").alias(c) for c in (*key, "body_chars", "reason")], F.lit(True).alias("counts"))
    chosen = F.struct(*[F.col(f"chosen.{c}").alias(c) for c in (*key, "body_chars")], F.lit(None).cast("string").alias("reason"), F.lit(False).alias("counts"))
    both = F.array_append(F.array(first), chosen)
    rows = choice.select(
        "match_id", "landed_rows", "failed_rows",
        F.explode(F.when(F.col("first.reason").isNotNull() & F.col("chosen").isNotNull(), both).otherwise(F.array(first))).alias("c"),
    ).select(
        "match_id", *[F.when(F.col("c.counts"), F.col(c)).otherwise(0).alias(c) for c in ("landed_rows", "failed_rows")], "c.*"
    ).drop("counts")
    bodies = (
        payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
        .select("match_id", "fetched_at", "requested_for", F.xxhash64("body").alias("body_hash"), "body")
        .join(rows.select("match_id", *key), ["match_id", *key], "left_semi")
        .dropDuplicates(["match_id", *key])
    )
    return rows.join(bodies, ["match_id", *key], "left").withColumns(
        {"http_status": F.when(F.col("body_hash").isNotNull(), 200), "bucket": match_bucket()}
    )


def merge_candidates(rows: DataFrame, before: int | None = None) -> DataFrame:
    """One row per match from the candidates of all its batches.

    ``match_id, status, reason, landed_rows, failed_rows, first, chosen, previous``:
    ``chosen`` is the best body, ``previous`` the best one of batches before
    ``before``.
    """
    ranked = rows.join(body_tie_ranks(rows, rows), ["match_id", "fetched_at", "body_hash"], "left")
    order = F.struct("fetched_at", F.coalesce("tie_rank", F.lit(0)).alias("tie_rank"), "requested_for")
    valid = F.col("body_hash").isNotNull() & F.col("reason").isNull()
    earlier = F.col("batch") < F.lit(before) if before is not None else F.lit(False)
    body = F.struct("fetched_at", "body_hash", "batch")
    per = ranked.groupBy("match_id").agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.sum("failed_rows").alias("failed_rows"),
        F.min_by(F.struct("reason", "fetched_at", "requested_for", "body_chars"), F.when(F.col("body_hash").isNotNull(), order)).alias("first"),
        # Equal bodies of one instant stay with the batch that brought them first.
        F.min_by(body, F.when(valid, F.struct(order, "batch"))).alias("chosen"),
        F.min_by(body, F.when(valid & earlier, F.struct(order, "batch"))).alias("previous"),
    )
    status = F.when(F.col("chosen").isNotNull(), "loaded").when(F.col("first").isNull(), "skipped").otherwise("quarantined")
    return per.withColumn("status", status).withColumn("reason", F.when(F.col("status") == "quarantined", F.col("first.reason")))


class StreamingLoad:
    """State and per-batch logic of a streaming match load into ``store``."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store
        self.store.create_tables()
        #: Set while a batch is applied: ids of the matches whose rows it brings.
        self.gained: DataFrame | None = None
        #: Called before a batch changes the tables, with its id and its own tables.
        self.before_write: Callable[[StreamingLoad, int, dict[str, DataFrame]], None] | None = None

    def candidates(self, buckets: list[int] | None = None, last: int | None = None) -> DataFrame:
        """Logged candidates of complete batches up to ``last``, or only those in some buckets
        (the filter prunes the log's partitions, so other buckets are not read)."""
        log = self.store.path(CANDIDATE_LOG)
        done = [os.path.dirname(p) for p in matching_paths(self.spark, os.path.join(log, "batch=*", "_SUCCESS"))]
        if not done:
            return self.spark.createDataFrame([], CANDIDATES)
        rows = self.spark.read.schema(CANDIDATES).option("basePath", log).parquet(*done)
        if last is not None:
            rows = rows.where(F.col("batch") <= last)
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the store up to date with one batch; running it again changes nothing."""
        payloads = batch.select("match_id", "requested_for", "fetched_at", "http_status", "body")
        load = MatchLoad.from_landed(self.spark, self.source_dir, payloads=payloads)
        target = os.path.join(self.store.path(CANDIDATE_LOG), f"batch={batch_id}")
        added = batch_candidates(load.choice, payloads)
        added.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        touched = load.choice.select("match_id")
        buckets = [r[0] for r in touched.select(match_bucket().alias("b")).distinct().collect()]
        known = self.candidates(buckets, batch_id).join(touched, "match_id", "left_semi")
        merged = cut_lineage(merge_candidates(known, before=batch_id))
        best_here = merged.where(F.col("chosen.batch") == batch_id)
        self.gained = best_here.select("match_id")
        replaces = not best_here.where(F.col("previous").isNotNull()).isEmpty()
        tables = {name: df.join(self.gained, "match_id", "left_semi") for name, df in load.tables().items()}
        if self.before_write is not None:
            self.before_write(self, batch_id, tables)
        for name, new in tables.items():
            self.replace_rows(name, new, replaces)
        write_quarantine(self.store, merged)

    def replace_rows(self, name: str, new: DataFrame, replaces: bool) -> None:
        """Store the rows of the gained matches, in place of older rows of theirs where there are any."""
        if replaces:
            kept = self.store.read(name).join(self.gained, "match_id", "left_anti")
            self.store.overwrite(name, kept.unionByName(new))
        else:
            self.store.append_new(name, new)

    def summary(self) -> DataFrame:
        """Per match: final status and reason, and landed row counts."""
        return merge_candidates(self.candidates())

    def outcomes(self) -> DataFrame:
        return self.summary().select("match_id", "status", "reason")


def run_stream(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    max_files: int | None = None,
    after_batch: Callable[[StreamingLoad, int], None] | None = None,
    before_write: Callable[[StreamingLoad, int, dict[str, DataFrame]], None] | None = None,
) -> StreamingLoad:
    """Process whatever has landed since the last run, then stop."""
    state = StreamingLoad(spark, source_dir, store)
    state.before_write = before_write

    def each(batch: DataFrame, batch_id: int) -> None:
        state.process(batch, batch_id)
        if after_batch is not None:
            after_batch(state, batch_id)
        store.drop_replaced()

    stream = read_landed_stream(spark, source_dir, "match_payloads", max_files)
    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
