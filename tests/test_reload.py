"""Loads that change an earlier one end with the tables of a single full load."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gamelake.plans import load as loads
from gamelake.sources.store import TableStore

from tests.util import assert_same, duck

TABLES_SQL = {
    "matches": loads.MATCHES_SQL, "player_info": loads.PLAYER_INFO_SQL, "champs": loads.CHAMPS_SQL,
    "items": loads.ITEMS_SQL, "champ_stats": loads.CHAMP_STATS_SQL,
}


@pytest.mark.parametrize("buckets", [None, 4])
def test_tables_equal_a_full_load(spark, small_dir, tmp_path, buckets):
    con = duck(small_dir)
    load = loads.MatchLoad.from_landed(spark, small_dir)
    store = TableStore(spark, str(tmp_path / "tables"), buckets=buckets)
    middle = load.roster.agg(F.expr("percentile_approx(added_at, 0.5)")).first()[0]
    early = replace(load, roster=load.roster.where(F.col("added_at") < F.lit(middle)))
    loads.backfill(early, store)
    before = store.read("player_info").count()
    new = loads.add_players(load, early.tracked, store)
    assert new.count() == store.read("player_info").count() - before > 0
    for name, sql in TABLES_SQL.items():
        assert_same(store.read(name), con, sql)
    assert loads.add_players(load, load.tracked, store).count() == 0

    report = {r.table_name: r for r in loads.rebuild(load, store).collect()}
    assert all(r.rows_deleted == r.rows_loaded > 0 for r in report.values())
    for name, sql in TABLES_SQL.items():
        assert_same(store.read(name), con, sql)
