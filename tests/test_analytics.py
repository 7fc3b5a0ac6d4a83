"""Analytics against their SQL statements, on clean and on odd data."""

import pytest

from gamelake.plans import analytics as A
from gamelake.plans.load import MatchLoad
from tests.util import assert_same, duck

TABLE_ONLY = {
    "player_champ_winrates": A.PLAYER_CHAMP_WINRATES_SQL,
    "winrate_by_patch": A.WINRATE_BY_PATCH_SQL,
    "matchup_winrates": A.MATCHUP_WINRATES_SQL,
    "lane_winrates": A.LANE_WINRATES_SQL,
    "rune_win_rates": A.RUNE_WIN_RATES_SQL,
    "daily_player_activity": A.DAILY_PLAYER_ACTIVITY_SQL,
    "game_duration_histogram": A.GAME_DURATION_HISTOGRAM_SQL,
    "player_champion_pool": A.PLAYER_CHAMPION_POOL_SQL,
    "patch_summary": A.PATCH_SUMMARY_SQL,
    "kda_by_champion": A.KDA_BY_CHAMPION_SQL,
    "champion_mastery_curve": A.CHAMPION_MASTERY_CURVE_SQL,
    "rolling_form": A.ROLLING_FORM_SQL,
    "win_streaks": A.WIN_STREAKS_SQL,
    "play_sessions": A.PLAY_SESSIONS_SQL,
    "stat_outlier_games": A.STAT_OUTLIER_GAMES_SQL,
    "item_pair_cooccurrence": A.ITEM_PAIR_COOCCURRENCE_SQL,
    "hourly_play_pattern": A.HOURLY_PLAY_PATTERN_SQL,
}

WITH_PARTS = {
    "cs_per_min_by_lane_patch": A.CS_PER_MIN_BY_LANE_PATCH_SQL,
    "champion_pick_rates": A.CHAMPION_PICK_RATES_SQL,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def ctx(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    load = MatchLoad.from_landed(spark, d)
    return load, load.tables(), duck(d)


@pytest.mark.parametrize("name", list(TABLE_ONLY))
def test_table_analytics(ctx, name):
    _, t, con = ctx
    assert_same(getattr(A, name)(t), con, TABLE_ONLY[name])


@pytest.mark.parametrize("name", list(WITH_PARTS))
def test_participant_analytics(ctx, name):
    load, t, con = ctx
    assert_same(getattr(A, name)(t, load.participant_rows()), con, WITH_PARTS[name])


def test_enemy_champion_winrates(ctx):
    load, t, con = ctx
    got = A.enemy_champion_winrates(t, load.tracked_players(), load.participant_rows())
    assert_same(got, con, A.ENEMY_CHAMPION_WINRATES_SQL)


TRACKED = {
    "teammate_champion_winrates": A.TEAMMATE_CHAMPION_WINRATES_SQL,
    "nemesis_players": A.NEMESIS_PLAYERS_SQL,
    "duo_partner_winrates": A.DUO_PARTNER_WINRATES_SQL,
    "gold_diff_vs_lane_opponent": A.GOLD_DIFF_VS_LANE_OPPONENT_SQL,
}


@pytest.mark.parametrize("name", list(TRACKED))
def test_tracked_participant_analytics(ctx, name):
    load, t, con = ctx
    got = getattr(A, name)(t, load.tracked_players(), load.participant_rows())
    assert_same(got, con, TRACKED[name])


def test_item_popularity_by_patch(ctx):
    load, t, con = ctx
    assert_same(A.item_popularity_by_patch(t, load.participant_rows()), con, A.ITEM_POPULARITY_BY_PATCH_SQL)


def test_cs_trend_slopes(ctx):
    _, t, con = ctx
    got = {r[0]: r for r in A.cs_trend_slopes(t).collect()}
    want = {r[0]: r for r in con.execute(A.CS_TREND_SLOPES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1]
        assert g[2] == pytest.approx(w[2], rel=1e-9)
        assert (g[3] is None and w[3] is None) or g[3] == pytest.approx(w[3], rel=1e-6, abs=1e-9)
