"""Parsing of landed bodies and the choice of the tracked participant, on made-up rows."""

from gamelake.operators.documents import with_documents
from gamelake.plans.analytics import tracked_with_participants


def test_text_after_the_object_is_not_json(spark):
    body = '{"metadata": {}, "info": {"gameDuration": 5}}'
    valid = [body, " " + body + " \n", '{"info": {"gameDuration": "}{"}}', "{}"]
    broken = [body + " xyz", body[:-1], body + ' {"x": 1}', body + " xyz}", body + "," + body, f"[{body}]", "{'info': 1", "", None]
    rows = list(enumerate(valid + broken))
    found = with_documents(spark.createDataFrame(rows, "n int, body string")).select("n", "is_json").collect()
    assert [r.is_json for r in sorted(found)] == [True] * len(valid) + [False] * len(broken)


def test_two_tracked_accounts_with_one_name(spark):
    info = spark.createDataFrame([("m", "ann")], "match_id string, username string")
    tracked = spark.createDataFrame([("m", "ann", 6, "p6"), ("m", "ann", 2, "p2")], "match_id string, username string, pos int, puuid string")
    parts = spark.createDataFrame([("m", 2, 100), ("m", 6, 200)], "match_id string, pos int, team_id int")
    rows = tracked_with_participants({"player_info": info}, tracked, parts).collect()
    assert [(r.my_puuid, r.my_team) for r in rows] == [("p2", 100)]


def test_text_fields_hold_only_text(spark):
    body = '{"info": {"gameMode": %s, "gameVersion": %s, "gameDuration": 5, "participants": [{"lane": %s, "puuid": "p"}, null]}}'
    rows = [(1, body % ('"5"', '"14.1"', '"TOP"')), (2, body % ("5", "14.1", "true")), (3, body % ('{"a": 1}', "null", "[1]"))]
    found = with_documents(spark.createDataFrame(rows, "n int, body string")).select("n", "is_json", "info").collect()
    assert all(r.is_json and r.info.gameDuration == 5 and r.info.participants[0].puuid == "p" for r in found)
    assert all(r.info.participants[1] is None for r in found)
    assert {r.n: (r.info.gameMode, r.info.gameVersion, r.info.participants[0].lane) for r in found} == {
        1: ("5", "14.1", "TOP"), 2: (None, None, None), 3: (None, None, None)
    }
