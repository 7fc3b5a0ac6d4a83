"""A bucketed store can be emptied, filled again and joined; rows are made up."""

from gamelake.sources.store import TableStore


def test_bucketed_store_resets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), buckets=4)
    store.create_tables()
    old, new = (
        spark.range(lo, lo + 20).selectExpr("concat('m', id) AS match_id") for lo in (0, 100)
    )

    def filled(name, ids):
        columns = {f.name.lower(): f.dataType for f in store.read(name).schema.fields}
        return ids.selectExpr("match_id", *[f"CAST(NULL AS {t.simpleString()}) AS {c}" for c, t in columns.items() if c != "match_id"])

    for ids in (old, new):
        for name in ("matches", "champs"):
            store.truncate(name)
            assert store.read(name).count() == 0
            store.append_new(name, filled(name, ids), ["match_id"])
        joined = store.read("matches").join(store.read("champs"), "match_id").select("match_id")
        assert {r.match_id for r in joined.collect()} == {r.match_id for r in ids.collect()}
