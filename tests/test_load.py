"""The load (validation, choice, five tables) against its SQL statement."""

import pytest

from gamelake.plans import load as L
from gamelake.schemas import TABLE_KEYS
from gamelake.plans.load import MatchLoad
from tests.util import assert_same, duck, rows_of

CASES = {
    "outcomes": L.OUTCOMES_SQL,
    "matches": L.MATCHES_SQL,
    "player_info": L.PLAYER_INFO_SQL,
    "champs": L.CHAMPS_SQL,
    "items": L.ITEMS_SQL,
    "champ_stats": L.CHAMP_STATS_SQL,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return MatchLoad.from_landed(spark, d), duck(d)


@pytest.mark.parametrize("name", list(CASES))
def test_tables_match_sql(loaded, name):
    load, con = loaded
    df = load.outcomes if name == "outcomes" else load.table(name)
    assert_same(df, con, CASES[name])


def test_keys_unique(loaded):
    load, _ = loaded
    for name, keys in TABLE_KEYS.items():
        df = load.table(name)
        assert df.count() == df.select(*keys).distinct().count(), name


def test_every_landed_match_has_one_outcome(loaded):
    load, _ = loaded
    landed = load.payloads.select("match_id").distinct().count()
    out = load.outcomes
    assert out.count() == landed
    assert out.where("status = 'quarantined' AND reason IS NULL").count() == 0
    assert out.where("status <> 'quarantined' AND reason IS NOT NULL").count() == 0


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_input_partitioning_does_not_change_tables(spark, odd_dir, parts):
    base = MatchLoad.from_landed(spark, odd_dir)
    shuffled = MatchLoad.from_landed(spark, odd_dir, payloads=base.payloads.repartition(parts))
    assert rows_of(shuffled.outcomes.collect()) == rows_of(base.outcomes.collect())
    for name in ("player_info", "items"):
        assert rows_of(shuffled.table(name).collect()) == rows_of(base.table(name).collect()), name
