"""Source-level and audit queries against their SQL statements."""

import pytest

from gamelake.plans import audit as AU
from tests.util import assert_same, duck

CASES = {
    "load_summary": AU.LOAD_SUMMARY_SQL,
    "quarantine_payloads": AU.QUARANTINE_PAYLOADS_SQL,
    "chosen_payloads": AU.CHOSEN_PAYLOADS_SQL,
    "resolve_roster": AU.RESOLVE_ROSTER_SQL,
    "recent_match_ids": AU.RECENT_MATCH_IDS_SQL,
    "missing_payloads": AU.MISSING_PAYLOADS_SQL,
    "late_payloads": AU.LATE_PAYLOADS_SQL,
    "tracked_participants": AU.TRACKED_PARTICIPANTS_SQL,
    "latest_item_catalog_version": AU.LATEST_ITEM_CATALOG_VERSION_SQL,
    "item_dimension": AU.ITEM_DIMENSION_SQL,
    "rune_dimension": AU.RUNE_DIMENSION_SQL,
    "new_matches_since_mark": AU.NEW_MATCHES_SINCE_MARK_SQL,
    "match_local_times": AU.MATCH_LOCAL_TIMES_SQL,
    "participant_rows": AU.PARTICIPANT_ROWS_SQL,
    "unmapped_catalog_ids": AU.UNMAPPED_CATALOG_IDS_SQL,
    "parse_match_payloads": AU.PARSE_MATCH_PAYLOADS_SQL,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def source(request, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return d, duck(d)


@pytest.mark.parametrize("name", list(CASES))
def test_audit_matches_sql(spark, source, name):
    d, con = source
    assert_same(getattr(AU, name)(spark, d), con, CASES[name])
