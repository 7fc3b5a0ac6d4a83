"""Timeline, objective and ban reports against their SQL."""

import pytest

from gamelake.plans import timelines

from tests.util import assert_same, duck

REPORTS = ["item_purchase_times", "next_item_winrates", "lane_gold_curve", "gold_lead_winrates", "objective_control_winrates", "champion_ban_rates"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_equals_its_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    report = getattr(timelines, f"{name}_job")(spark, source_dir)
    assert_same(report, duck(source_dir), getattr(timelines, f"{name.upper()}_SQL"))
