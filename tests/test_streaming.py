"""Streams over many small landed files equal the batch results, across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gamelake.plans.audit import load_summary_frame
from gamelake.plans.load import MatchLoad, rejected_matches
from gamelake.plans.reports import champ_winrates
from gamelake.schemas import TABLES
from gamelake.sources.store import TableStore
from gamelake.streaming import live
from gamelake.streaming.ingest import StreamingLoad, run_stream
from tests.util import rows_of

LANDED = ["match_payloads", "accounts", "roster", "match_history", "patch_versions", "item_catalogs", "rune_trees"]


@pytest.fixture(scope="module")
def split_dir(spark, small_dir):
    """The small landed set with payloads (in reverse landing order) and
    histories spread over several files each."""
    root = tempfile.mkdtemp(prefix="landed-split-")
    for name in LANDED:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        out = os.path.join(root, f"{name}.parquet")
        if name in ("match_payloads", "match_history"):
            df.orderBy(df.columns[2] if name == "match_payloads" else "fetched_at", ascending=False).repartition(6).write.parquet(out)
        else:
            df.coalesce(1).write.parquet(out)
    return root



def test_stream_ingest_equals_backfill_across_restart(spark, split_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, os.path.join(root, "store"))
    ck = os.path.join(root, "ck")
    run_stream(spark, split_dir, store, ck, max_files=2)
    state = run_stream(spark, split_dir, store, ck, max_files=2)
    batch = MatchLoad.from_landed(spark, split_dir)
    assert rows_of(state.outcomes().collect()) == rows_of(batch.outcomes.collect())
    for name, df in batch.tables().items():
        assert rows_of(store.read(name).collect()) == rows_of(df.collect()), name


def test_stream_summary_and_winrates(spark, split_dir):
    batch = MatchLoad.from_landed(spark, split_dir)
    t = batch.tables()
    got = live.stream_champ_winrates(spark, split_dir, max_files=3)
    assert rows_of(got.collect()) == rows_of(champ_winrates(t["player_info"], t["matches"]).collect())
    summary = live.stream_load_summary(spark, split_dir, max_files=3)
    assert rows_of(summary.collect()) == rows_of(load_summary_frame(batch.choice).collect())


def test_stream_fetch_queue_equals_missing_payloads(spark, split_dir):
    from gamelake.plans.audit import missing_payloads

    got = live.stream_fetch_queue(spark, split_dir, max_files=2)
    assert rows_of(got.collect()) == rows_of(missing_payloads(spark, split_dir).collect())


def assert_equals_backfill(state, store, batch):
    assert rows_of(state.outcomes().collect()) == rows_of(batch.outcomes.collect())
    for name, df in batch.tables().items():
        assert rows_of(store.read(name).collect()) == rows_of(df.collect()), name
    assert rows_of(store.read("quarantine").collect()) == rows_of(rejected_matches(batch.choice).collect())


def test_stream_resumes_after_a_failed_batch(spark, split_dir):
    root = tempfile.mkdtemp(prefix="stream-crash-")
    store = TableStore(spark, os.path.join(root, "store"))
    ck = os.path.join(root, "ck")
    failed = []

    def fail_once(state, batch_id):
        # A failure after batch 1's writes, before its commit: the restart replays it.
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stop in the middle of the stream")

    with pytest.raises(Exception):
        run_stream(spark, split_dir, store, ck, max_files=2, after_batch=fail_once)
    state = run_stream(spark, split_dir, store, ck, max_files=2)
    assert_equals_backfill(state, store, MatchLoad.from_landed(spark, split_dir))


def test_a_batch_may_stop_at_every_write(spark, data_root, tmp_path, monkeypatch):
    """A batch that replaces rows stops as each table is replaced, and is run again each time."""
    source = os.path.join(data_root, "sf0.001")
    landed = MatchLoad.from_landed(spark, source).payloads
    store = TableStore(spark, str(tmp_path / "store"))
    state = StreamingLoad(spark, source, store)
    state.before_write = live.log_champ_changes
    # Made up: every fetch again a year later.  Those land first, so the real ones bring better bodies of stored matches.
    state.process(landed.withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 YEAR")), 0)
    write, stops = TableStore.overwrite, [*TABLES, "quarantine"]

    def stopping(self, name, df):
        write(self, name, df)
        if stops and stops[0] == name:
            raise RuntimeError(stops.pop(0))

    monkeypatch.setattr(TableStore, "overwrite", stopping)
    while stops:
        with pytest.raises(RuntimeError, match=f"^{stops[0]}$"):
            state.process(landed, 1)
    state.process(landed, 1)
    assert_equals_backfill(state, store, MatchLoad.from_landed(spark, source))
    rates = live.champ_winrates_from_changes(state)
    assert rows_of(rates.collect()) == rows_of(champ_winrates(store.read("player_info"), store.read("matches")).collect())


def test_tied_bodies_of_different_batches(spark, data_root, tmp_path):
    """Two bodies fetched at one instant land in different batches; the smaller one wins, as in one load."""
    source = os.path.join(data_root, "sf0.001")
    load = MatchLoad.from_landed(spark, source)
    good = load.choice.where("status = 'loaded'").select("match_id", "chosen.fetched_at", "chosen.requested_for")
    landed = load.payloads.join(good, ["match_id", "fetched_at", "requested_for"]).dropDuplicates(["match_id"])

    def batch(number: int):
        # Made up: another game length, and for half of the matches a blank that makes the body smaller.
        blank = f"if(crc32(match_id) % 2 = {number}, ' ', '')"
        changed = f"""concat('{{', {blank}, replace(substr(body, 2), '"gameDuration":', '"gameDuration":{number + 1}'))"""
        return landed.withColumn("body", F.expr(changed)).select(load.payloads.columns)

    store = TableStore(spark, str(tmp_path / "store"))
    state = StreamingLoad(spark, source, store)
    for number in (0, 1):
        state.process(batch(number), number)
    whole = MatchLoad.from_landed(spark, source, payloads=batch(0).unionByName(batch(1)))
    assert_equals_backfill(state, store, whole)
    lengths = {str(int(r.game_duration))[0] for r in store.read("matches").collect()}
    assert lengths == {"1", "2"}
