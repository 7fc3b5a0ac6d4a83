"""Stored tables: a second backfill adds nothing; batches equal one backfill."""

import os
import tempfile

from pyspark.sql import functions as F

from gamelake.plans.load import MatchLoad, backfill, incremental_load
from gamelake.schemas import TABLES
from gamelake.sources.store import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp")))


def _snapshot(store):
    return {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in TABLES}


def test_backfill_twice_adds_nothing(spark, odd_dir):
    store = _store(spark)
    load = MatchLoad.from_landed(spark, odd_dir)
    backfill(load, store)
    first = _snapshot(store)
    backfill(MatchLoad.from_landed(spark, odd_dir), store)
    assert _snapshot(store) == first
    assert len(first["matches"]) == load.table("matches").count()


def test_split_backfills_equal_one(spark, small_dir):
    whole = _store(spark)
    backfill(MatchLoad.from_landed(spark, small_dir), whole)
    parts = _store(spark)
    payloads = MatchLoad.from_landed(spark, small_dir).payloads
    # Each match's rows stay together, so every batch sees all its bodies.
    bucket = F.abs(F.xxhash64("match_id")) % 3
    for b in range(3):
        backfill(MatchLoad.from_landed(spark, small_dir, payloads=payloads.where(bucket == b)), parts)
    assert _snapshot(parts) == _snapshot(whole)


def test_incremental_skips_at_or_before_mark(spark, small_dir):
    store = _store(spark)
    payloads = MatchLoad.from_landed(spark, small_dir).payloads
    cut = F.lit("2026-01-01 00:00:00").cast("timestamp")
    backfill(MatchLoad.from_landed(spark, small_dir, payloads=payloads.where(F.col("fetched_at") < cut)), store)
    mark = store.read("matches").agg(F.max("datetime")).first()[0]
    before = store.read("matches").count()
    new = incremental_load(MatchLoad.from_landed(spark, small_dir, payloads=payloads.where(F.col("fetched_at") >= cut)), store)
    assert new.where(F.col("datetime") <= F.lit(mark)).count() == 0
    assert store.read("matches").count() == before + new.count()
    assert store.read("matches").select("match_id").distinct().count() == store.read("matches").count()
