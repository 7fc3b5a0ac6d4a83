"""Parsing landed match documents.

A body is parsed once, against :data:`gamelake.schemas.DOCUMENT_SCHEMA`, into a
narrow typed struct.  That parser accepts a field of another JSON type, and
text or further objects behind the first one.  So the body is also tokenized,
which builds no values, to see that it is one JSON object and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.schemas import CORRUPT_FIELD, DOCUMENT_SCHEMA

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def _text(value: Column) -> Column:
    """A JSON value if it is text; NULL for numbers, objects and other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _with_texts(info: Column) -> Column:
    """``info`` with its text fields as strings."""
    def player(p: Column) -> Column:
        read = p
        for name in ("puuid", "championName", "lane", "teamPosition"):
            read = read.withField(name, _text(p[name]))
        return F.when(p.isNotNull(), read)

    players = F.transform(info["participants"], player)
    return (
        info.withField("gameMode", _text(info["gameMode"])).withField("gameVersion", _text(info["gameVersion"])).withField("participants", players)
    )


def with_documents(landed: DataFrame) -> DataFrame:
    """Landed rows with ``info``, ``is_json``, ``body_chars`` and ``body_hash``.

    The body itself is dropped; ``body_hash`` (xxhash64) identifies equal
    bodies without carrying them.
    """
    # The parse sits in a one-element explode (a Generate node), so the
    # optimizer cannot inline ``from_json`` into each later use of ``_doc``:
    # every body is parsed exactly once.
    parsed = landed.select(
        "*",
        F.explode(F.array(F.from_json(F.col("body"), DOCUMENT_SCHEMA, _JSON_OPTIONS))).alias("_doc"),
    )
    # The parser stops after the first value and forgives some errors.  Put in
    # brackets, the body must be a list of exactly one value.
    is_json = F.coalesce(
        F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
        & (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1)
        & F.col("_doc").isNotNull(),
        F.lit(False),
    )
    return parsed.select(
        *[c for c in landed.columns if c != "body"],
        F.length("body").cast("bigint").alias("body_chars"),
        F.xxhash64("body").alias("body_hash"),
        is_json.alias("is_json"),
        F.when(is_json, _with_texts(F.col("_doc.info"))).alias("info"),
    )


def missing_required(info: Column) -> Column:
    """True when a JSON document lacks a field every load needs.

    Required: ``gameCreation``, ``gameDuration``, ``gameVersion`` and a
    non-empty ``participants`` list whose members all have ``puuid``,
    ``championName`` and ``teamId``.
    """
    parts = info.getField("participants")
    return (
        info.isNull()
        | info.getField("gameCreation").isNull()
        | info.getField("gameDuration").isNull()
        | info.getField("gameVersion").isNull()
        | parts.isNull()
        | (F.size(parts) == 0)
        | F.exists(
            parts,
            lambda p: p.isNull()
            | p.getField("puuid").isNull()
            | p.getField("championName").isNull()
            | p.getField("teamId").isNull(),
        )
    )


def with_positions(participants: Column) -> Column:
    """Participants with their 0-based list position added as ``pos``."""
    return F.transform(participants, lambda p, i: p.withField("pos", i))
