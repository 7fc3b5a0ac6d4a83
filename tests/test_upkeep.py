"""Corrections of stored tables, the quarantine between loads, and the export by patch."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gamelake.plans import load as loads
from gamelake.plans import upkeep
from gamelake.plans.audit import QUARANTINE_PAYLOADS_SQL
from gamelake.plans.reports import WIDE_MATCH_EXPORT_SQL, wide_match_export
from gamelake.sources.catalogs import item_dimension
from gamelake.sources.store import TableStore, matching_paths

from tests.test_reload import TABLES_SQL
from tests.util import assert_same, duck, rows_of


@pytest.fixture(scope="module")
def load(spark, small_dir):
    return loads.MatchLoad.from_landed(spark, small_dir)


def earlier(df, column):
    """The older half of the rows."""
    return df.where(F.col(column) < F.lit(df.agg(F.expr(f"percentile_approx({column}, 0.5)")).first()[0]))


def test_quarantine_follows_new_payloads_and_players(spark, load, small_dir, tmp_path):
    con, store = duck(small_dir), TableStore(spark, str(tmp_path / "tables"), buckets=4)
    early = replace(load, payloads=earlier(load.payloads, "fetched_at"), roster=earlier(load.roster, "added_at"))
    loads.backfill(early, store)
    before = {r.match_id: r.reason for r in store.read("quarantine").collect()}
    report = loads.retry_quarantined(load, load.payloads.exceptAll(early.payloads), early.tracked, store).collect()
    for name, sql in {**TABLES_SQL, "quarantine": QUARANTINE_PAYLOADS_SQL}.items():
        assert_same(store.read(name), con, sql)
    after = {r.match_id: r.reason for r in store.read("quarantine").collect()}
    assert {r.match_id: (r.reason_before, r.reason_after) for r in report} == {
        m: (before.get(m), after.get(m)) for m in before.keys() | after.keys()
    }
    assert all(r.loaded == (r.reason_after is None) for r in report) and any(r.loaded for r in report)
    version = store.location("matches")
    again = loads.retry_quarantined(load, load.payloads.limit(0), load.tracked, store).collect()
    assert all(r.reason_before == r.reason_after for r in again) and store.location("matches") == version


def test_lane_opponents_by_position(spark, small_dir, tmp_path):
    con, store = duck(small_dir), TableStore(spark, str(tmp_path / "tables"), buckets=4)
    assert_same(upkeep.correct_lane_opponents_job(spark, small_dir, store), con, upkeep.CORRECT_LANE_OPPONENTS_SQL)
    corrected = upkeep.CORRECT_LANE_OPPONENTS_SQL.replace(
        "\nSELECT pi.match_id, pi.username, nullif", ", corrected AS (SELECT pi.match_id, pi.username, nullif"
    ) + ") SELECT pi.* REPLACE (c.new_opponent AS opposing_champ) FROM player_info pi JOIN corrected c USING (match_id, username)"
    assert_same(store.read("player_info"), con, corrected)


def test_items_are_renamed(spark, load, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    versions = [r.version for r in load.item_catalogs.select("version").distinct().orderBy("version").collect()]
    old, new = (item_dimension(load.item_catalogs, v) for v in (versions[0], versions[-1]))
    old_names, new_names = ({r.item_id: r.item_name for r in d.collect()} for d in (old, new))
    build = loads.normalize.build_items(load.docs, old, load.rune_dim)
    store.overwrite("items", build)
    before = {(r.match_id, r.champ_name): r.asDict() for r in build.collect()}
    report = upkeep.rename_items(load, new, store).collect()
    want, changed = {}, {}
    for r in loads.normalize.item_ids(load.docs).collect():
        row = before[r.match_id, r.champ_name]
        for i in range(1, 9):
            name, own = new_names.get(r[f"id{i}"]), row[f"item{i}"]
            if name is not None and name != own:
                changed.setdefault((r[f"id{i}"], old_names.get(r[f"id{i}"]) or "Unknown", name), []).append(r.match_id)
                row[f"item{i}"] = name
        want[r.match_id, r.champ_name] = row
    assert {(r.match_id, r.champ_name): r.asDict() for r in store.read("items").collect()} == want
    assert {tuple(r) for r in report} == {(*k, len(m), len(set(m))) for k, m in changed.items()} and changed
    assert upkeep.rename_items(load, new, store).count() == 0


def test_export_rewrites_only_changed_patches(spark, load, small_dir, tmp_path):
    folder = str(tmp_path / "export")
    wide = spark.createDataFrame(wide_match_export(load.tables()).toPandas(), wide_match_export(load.tables()).schema)
    first = upkeep.refresh_export(wide, folder).collect()
    assert all(r.rewritten and r.rows_before == 0 for r in first)
    assert_same(upkeep.read_export(spark, folder), duck(small_dir), WIDE_MATCH_EXPORT_SQL)
    files = matching_paths(spark, folder + "/v*/*/*.parquet")
    assert not any(r.rewritten for r in upkeep.refresh_export(wide.orderBy("match_id"), folder).collect())
    assert matching_paths(spark, folder + "/v*/*/*.parquet") == files

    one, two = sorted(r.patch_id for r in first)[:2]
    # One patch loses its rows; in another, a value moves from one column to an empty one.
    edited = wide.where(F.col("patch_id") != one).withColumns({
        "region": F.when(F.col("patch_id") == two, F.col("champ_name")), "champ_name": F.when(F.col("patch_id") != two, F.col("champ_name")),
    })
    report = {r.patch_id: r for r in upkeep.refresh_export(edited, folder).collect()}
    assert one not in report and [p for p, r in report.items() if r.rewritten] == [two]
    assert rows_of(upkeep.read_export(spark, folder).collect()) == rows_of(edited.collect())
    assert set(files) < set(matching_paths(spark, folder + "/v*/*/*.parquet"))
    assert not any(r.rewritten for r in upkeep.refresh_export(edited, folder).collect())
