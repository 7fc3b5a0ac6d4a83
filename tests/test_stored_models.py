"""Stored reports keep their names: a second run replaces the first."""

from gamelake.plans.audit import quarantine_payloads
from gamelake.plans.load import MatchLoad, backfill
from gamelake.plans.reports import champ_winrates_job
from gamelake.sources.store import TableStore, models_store
from pyspark.sql import functions as F
from tests.util import rows_of


def test_a_second_run_replaces_the_first(spark, odd_dir, small_dir):
    first = champ_winrates_job(spark, odd_dir)
    before = rows_of(first.collect())
    second = rows_of(champ_winrates_job(spark, small_dir).collect())
    assert rows_of(spark.newSession().table("gamelake.champ_winrates").collect()) == second != before
    assert rows_of(first.collect()) == before


def test_a_table_may_be_replaced_by_other_columns(spark):
    store = models_store(spark)
    for columns in (["id"], ["id", "id + 1 AS next"]):
        store.publish_table("numbers", spark.range(3).selectExpr(*columns))
        assert len(spark.newSession().table("gamelake.numbers").columns) == len(columns)


def test_quarantine_drops_a_match_once_it_loads(spark, odd_dir, tmp_path):
    """The first load sees only broken bodies (made up by cutting real ones short)."""
    store = TableStore(spark, str(tmp_path / "tables"))
    load = MatchLoad.from_landed(spark, odd_dir)
    broken = load.payloads.withColumn("body", F.expr("left(body, length(body) - 1)"))
    backfill(MatchLoad.from_landed(spark, odd_dir, payloads=broken), store)
    assert store.read("quarantine").count() > store.read("matches").count() == 0
    backfill(load, store)
    final = {r.match_id for r in quarantine_payloads(spark, odd_dir).collect()}
    assert {r.match_id for r in store.read("quarantine").collect()} == final
