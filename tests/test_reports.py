"""Reports against their SQL statements, on clean and on odd data."""

import pytest

from gamelake.plans import reports as R
from gamelake.plans.load import MatchLoad
from tests.util import assert_same, duck


@pytest.fixture(scope="module", params=["small", "odd"])
def ctx(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return MatchLoad.from_landed(spark, d).tables(), duck(d)


def test_champ_winrates(ctx):
    t, con = ctx
    assert_same(R.champ_winrates(t["player_info"], t["matches"]), con, R.CHAMP_WINRATES_SQL)


def test_player_match_stats(ctx):
    t, con = ctx
    assert_same(R.player_match_stats(t), con, R.PLAYER_MATCH_STATS_SQL)


def test_item_slot_win_rates(ctx):
    t, con = ctx
    assert_same(R.item_slot_win_rates(t["player_info"], t["items"]), con, R.ITEM_SLOT_WIN_RATES_SQL)


def test_best_build(ctx):
    t, con = ctx
    assert_same(R.best_build(t["player_info"], t["items"]), con, R.BEST_BUILD_SQL)


def test_matchup_items(ctx):
    t, con = ctx
    assert_same(R.matchup_items(t["player_info"], t["items"]), con, R.MATCHUP_ITEMS_SQL)


def test_cs_trend(ctx):
    t, con = ctx
    assert_same(R.cs_trend(t), con, R.CS_TREND_SQL)


def test_best_build_is_top_one_matchup_ranking(ctx):
    t, _ = ctx
    best = R.best_build(t["player_info"], t["items"])
    rates = R.item_slot_win_rates(t["player_info"], t["items"]).where("rank = 1")
    assert best.select("player_champ", "slot", "item").exceptAll(rates.select("player_champ", "slot", "item")).count() == 0
    assert best.count() == rates.count()


def test_unknown_champion_gives_empty_frame_with_schema(ctx):
    t, _ = ctx
    df = R.best_build(t["player_info"], t["items"], champ="no such champion")
    assert df.count() == 0
    assert df.columns == ["player_champ", "slot", "item", "win_rate", "games"]


def _source_cases():
    return {
        "champion_choices_job": R.CHAMPION_CHOICES_SQL,
        "opponent_choices_job": R.OPPONENT_CHOICES_SQL,
        "best_build_labels_job": R.BEST_BUILD_LABELS_SQL,
        "cs_trend_labels_job": R.CS_TREND_LABELS_SQL,
        "wide_match_export_job": R.WIDE_MATCH_EXPORT_SQL,
        "refresh_stats_models": R.REFRESH_STATS_MODELS_SQL,
        "compat_items_table": R.COMPAT_ITEMS_TABLE_SQL,
    }


@pytest.mark.parametrize("name", list(_source_cases()))
def test_jobs_match_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(getattr(R, name)(spark, d), duck(d), _source_cases()[name])
