import datetime as dt

import pytest

from gamelake.plans.features import PREGAME_FEATURES_SQL, past_record, pregame_features_job

from tests.util import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pregame_features(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(pregame_features_job(spark, source), duck(source), PREGAME_FEATURES_SQL)


def test_games_of_no_length_count_for_each_other_only(spark):
    at = [dt.datetime(2025, 1, 1, hour) for hour in range(4)]
    rows = [("a", at[0], at[1], True), ("b", at[1], at[1], True), ("c", at[1], at[1], False), ("d", at[2], at[3], None), ("e", at[3], at[3], None)]
    played = spark.createDataFrame([("x", *r) for r in rows], "k string, match_id string, datetime timestamp_ntz, ends timestamp_ntz, win boolean")
    found = {r.match_id: tuple(r)[2:] for r in past_record(played.select("k", "match_id", "datetime"), played, ["k"], "my").collect()}
    assert found == {"a": (0, 0, None), "b": (2, 1, at[1]), "c": (2, 2, at[1]), "d": (3, 2, at[1]), "e": (4, 2, at[3])}
