"""Helpers shared by the tests: DuckDB over the landed tables and
order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED = ["match_payloads", "accounts", "roster", "match_history", "patch_versions", "item_catalogs", "rune_trees", "match_timelines", "team_objectives"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in Spark: {sorted(g - w, key=repr)[:3]}; "
            f"only in SQL: {sorted(w - g, key=repr)[:3]}"
        )
