"""Readers of the landed raw inputs.

Each input is a Parquet dataset ``<source_dir>/<name>.parquet`` (a file or a
folder of files).  Only the columns a job selects are read: Catalyst prunes
the scan to them and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Landed inputs of the match service and what each holds.
LANDED_INPUTS = {
    "match_payloads": "one row per fetch of a match document (JSON body)",
    "accounts": "account lookups: puuid, game_name, tag_line",
    "roster": "players to track, names and tags as typed",
    "match_timelines": "frames by minute and item purchases per match",
    "team_objectives": "objectives taken by each team per match",
    "match_history": "match-id lists returned per player, newest first",
    "patch_versions": "version lists, newest first",
    "item_catalogs": "item catalog JSON per version",
    "rune_trees": "rune catalog trees per version",
}


def landed_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed input by name."""
    if name not in LANDED_INPUTS:
        raise ValueError(f"unknown landed input {name!r}")
    return spark.read.parquet(landed_path(source_dir, name))


class Landed:
    """Lazy accessors for every landed input of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_INPUTS:
            return read_landed(self.spark, self.source_dir, name)
        raise AttributeError(name)
