"""Column functions on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from gamelake.functions import build_label, cs_per_min, game_mode, local_wall_time, normalize_name, patch_id, rune_label, time_label


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_patch_id(spark):
    df = spark.createDataFrame([("14.10.5.1",), ("14",), ("31.1",), (None,)], "v string")
    got = [r[0] for r in df.select(patch_id("v")).collect()]
    assert got == ["14.10", "14", "31.1", None]


def test_game_mode(spark):
    rows = [("CLASSIC", 420), ("CLASSIC", 440), ("CLASSIC", None), ("CLASSIC", 400), ("ARAM", 420), (None, 420), ("urf", 900)]
    df = spark.createDataFrame(rows, "m string, q int")
    got = [r[0] for r in df.select(game_mode("m", "q")).collect()]
    assert got == ["Ranked", "Ranked", "Norms", "Norms", "ARAM", "Unknown", "urf"]


def test_wall_times_keep_milliseconds_and_zone(spark):
    df = spark.createDataFrame([(1700000000123,)], "ms long")
    utc, ny = df.select(local_wall_time("ms", "UTC"), local_wall_time("ms", "America/New_York")).first()
    assert utc == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert ny == dt.datetime(2023, 11, 14, 17, 13, 20, 123000)


def test_wall_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(1700000000123,)], "ms long")
        assert df.select(local_wall_time("ms", "UTC")).first()[0] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalize_name_trims_unicode_space(spark):
    # Made-up names, typed with tabs, no-break and ideographic spaces.
    rows = [(" Quiet Harbor　",), ("\tna1 ",), ("  Frost Tide ",)]
    df = spark.createDataFrame(rows, "v string")
    assert [r[0] for r in df.select(normalize_name("v")).collect()] == ["quiet harbor", "na1", "frost tide"]


def test_cs_per_min_zero_duration_is_null(spark):
    df = spark.createDataFrame([(210, 1800.0), (0, 0.0)], "cs long, d double")
    assert [r[0] for r in df.select(cs_per_min("cs", "d")).collect()] == [7.0, None]


def test_build_label_rounds_half_to_even_on_exact_value(spark):
    df = spark.createDataFrame([(1, "Axe", 1.0), (2, "Boots", 1 / 32), (3, "Staff", 0.02675)], "s int, i string, r double")
    got = [r[0] for r in df.select(build_label("s", "i", "r")).collect()]
    # 0.02675 * 100 is just below 2.675 in binary, so it rounds down.
    assert got == ["ITEM1: Axe (Win Rate: 100.00%)", "ITEM2: Boots (Win Rate: 3.12%)", "ITEM3: Staff (Win Rate: 2.67%)"]


def test_time_label_drops_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 9, 5, 59, 999000),)], "t timestamp_ntz")
    assert df.select(time_label("t")).first()[0] == "2025-01-06 09:05"


def test_rune_label(spark):
    df = spark.createDataFrame([(7101, "Gravecall"), (9999, None), (None, None)], "i int, n string")
    got = [r[0] for r in df.select(rune_label(F.col("i"), F.col("n"))).collect()]
    assert got == ["Gravecall", "Unknown (9999)", None]
