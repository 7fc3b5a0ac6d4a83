import pytest

from gamelake.plans.percentiles import PLAYER_PERCENTILES_SQL, player_percentiles_job

from tests.util import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_player_percentiles(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(player_percentiles_job(spark, source), duck(source), PLAYER_PERCENTILES_SQL)
