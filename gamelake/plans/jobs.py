"""Runnable jobs: each takes ``(spark, source_dir, **params)`` and returns a
DataFrame built from the landed inputs in ``source_dir``.

They rebuild the five tables from the landed payloads (the same plan a
backfill writes), then apply one analysis.  Against a stored table set the
analysis functions in :mod:`gamelake.plans.analytics` and
:mod:`gamelake.plans.reports` take the stored frames directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelake.plans import analytics, models
from gamelake.plans.load import MatchLoad


class _Context:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.load = MatchLoad.from_landed(spark, source_dir)
        self.t = self.load.tables()

    @property
    def tracked(self) -> DataFrame:
        return self.load.tracked_players()

    @property
    def parts(self) -> DataFrame:
        return self.load.participant_rows()


def player_champ_winrates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.player_champ_winrates(_Context(spark, source_dir).t)


def winrate_by_patch(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.winrate_by_patch(_Context(spark, source_dir).t)


def matchup_winrates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.matchup_winrates(_Context(spark, source_dir).t)


def lane_winrates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lane_winrates(_Context(spark, source_dir).t)


def kda_by_champion(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kda_by_champion(_Context(spark, source_dir).t)


def rune_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rune_win_rates(_Context(spark, source_dir).t)


def gold_diff_vs_lane_opponent(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.gold_diff_vs_lane_opponent(c.t, c.tracked, c.parts)


def champion_pick_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.champion_pick_rates(c.t, c.parts)


def item_popularity_by_patch(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.item_popularity_by_patch(c.t, c.parts)


def teammate_champion_winrates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.teammate_champion_winrates(c.t, c.tracked, c.parts)


def enemy_champion_winrates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.enemy_champion_winrates(c.t, c.tracked, c.parts)


def duo_partner_winrates(spark: SparkSession, source_dir: str, min_games: int = 3) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.duo_partner_winrates(c.t, c.tracked, c.parts, min_games)


def nemesis_players(spark: SparkSession, source_dir: str, min_games: int = 3) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.nemesis_players(c.t, c.tracked, c.parts, min_games)


def cs_per_min_by_lane_patch(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return analytics.cs_per_min_by_lane_patch(c.t, c.parts)


def daily_player_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_player_activity(_Context(spark, source_dir).t)


def hourly_play_pattern(spark: SparkSession, source_dir: str, tz: str = "UTC") -> DataFrame:
    return analytics.hourly_play_pattern(_Context(spark, source_dir).t, tz)


def game_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.game_duration_histogram(_Context(spark, source_dir).t)


def player_champion_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.player_champion_pool(_Context(spark, source_dir).t)


def item_pair_cooccurrence(spark: SparkSession, source_dir: str, min_games: int = 5) -> DataFrame:
    return analytics.item_pair_cooccurrence(_Context(spark, source_dir).t, min_games)


def patch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.patch_summary(_Context(spark, source_dir).t)


def stat_outlier_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stat_outlier_games(_Context(spark, source_dir).t)


def cs_trend_slopes(spark: SparkSession, source_dir: str, min_games: int = 5) -> DataFrame:
    return analytics.cs_trend_slopes(_Context(spark, source_dir).t, min_games)


def champion_mastery_curve(spark: SparkSession, source_dir: str, max_n: int = 50) -> DataFrame:
    return analytics.champion_mastery_curve(_Context(spark, source_dir).t, max_n)


def rolling_form(spark: SparkSession, source_dir: str, window: int = 20) -> DataFrame:
    return analytics.rolling_form(_Context(spark, source_dir).t, window)


def win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.win_streaks(_Context(spark, source_dir).t)


def play_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    return analytics.play_sessions(_Context(spark, source_dir).t, gap_minutes)


def approx_distinct_players_by_patch(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return models.approx_distinct_players_by_patch(c.t, c.parts)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.approx_duration_quantiles(_Context(spark, source_dir).t)


def approx_cs_per_min_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.approx_cs_per_min_percentiles(_Context(spark, source_dir).t)


def approx_item_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _Context(spark, source_dir)
    return models.approx_item_heavy_hitters(c.t, c.parts)


def champion_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.champion_strength_ratings(_Context(spark, source_dir).t)


def champion_elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.champion_elo_ratings(_Context(spark, source_dir).t)


def player_teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.player_teammate_components(_Context(spark, source_dir).parts)


def champion_role_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    c = _Context(spark, source_dir)
    return models.champion_role_clusters(c.t, c.parts, k)


def win_probability_model(spark: SparkSession, source_dir: str, split: str = "2026-03-01 00:00:00") -> DataFrame:
    return models.win_probability_model(_Context(spark, source_dir).t, split)


def item_recommendations(spark: SparkSession, source_dir: str, top_n: int = 5) -> DataFrame:
    return models.item_recommendations(_Context(spark, source_dir).t, top_n)
