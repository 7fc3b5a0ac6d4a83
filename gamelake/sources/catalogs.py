"""Item and rune catalogs flattened to lookup dimensions.

Both catalogs are small, fixed-size lookup data (hundreds of rows).  The
loaders join them with a size-checked broadcast (see
:mod:`gamelake.operators.lookup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rune catalog version the loader names runes from unless told otherwise.
DEFAULT_RUNE_VERSION = "31.5.1"

_ITEM_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("gold", T.StructType([T.StructField("total", T.LongType())])),
    ]
)
_ITEM_BODY = T.StructType([T.StructField("data", T.MapType(T.StringType(), _ITEM_ENTRY))])


def latest_item_catalog_version(patch_versions: DataFrame, item_catalogs: DataFrame) -> DataFrame:
    """Element 0 of the most recently fetched version list.

    One row: ``version`` (NULL for an empty list), ``listed_at`` and
    ``has_catalog`` (an item catalog exists for exactly that version).
    """
    latest = patch_versions.agg(
        F.max_by(F.struct(F.get(F.col("versions"), 0).alias("version"), F.col("fetched_at")), F.col("fetched_at")).alias("v")
    ).select(F.col("v.version").alias("version"), F.col("v.fetched_at").alias("listed_at"))
    catalogs = item_catalogs.select(F.col("version").alias("cat_version")).distinct()
    return (
        latest.join(catalogs, latest.version == catalogs.cat_version, "left")
        .groupBy("version", "listed_at")
        .agg(F.count("cat_version").alias("n"))
        .select("version", "listed_at", (F.col("n") > 0).alias("has_catalog"))
    )


def item_dimension(item_catalogs: DataFrame, version: str | DataFrame) -> DataFrame:
    """``item_id, item_name, total_gold`` from the catalog of ``version``.

    ``version`` is a literal or a one-column frame holding it (for example the
    result of :func:`latest_item_catalog_version`).  Keys that are not decimal
    integers are skipped; several ids may share one name.
    """
    if isinstance(version, DataFrame):
        chosen = item_catalogs.join(version.select(F.col("version")), "version", "left_semi")
    else:
        chosen = item_catalogs.where(F.col("version") == F.lit(version))
    entries = chosen.select(F.explode(F.from_json("body", _ITEM_BODY).getField("data")).alias("key", "entry"))
    return entries.where(F.col("key").rlike(r"^[+-]?[0-9]+$")).select(
        F.col("key").cast("bigint").alias("item_id"),
        F.col("entry.name").alias("item_name"),
        F.col("entry.gold.total").alias("total_gold"),
    )


def rune_dimension(rune_trees: DataFrame, version: str = DEFAULT_RUNE_VERSION) -> DataFrame:
    """``rune_id, rune_name, tree_id, slot`` of one rune catalog version.

    Trees are read in ascending ``tree_id``, slots and runes in list order; a
    rune id listed more than once takes its last occurrence.  Copies of a tree
    row are read once.
    """
    trees = rune_trees.where(F.col("version") == F.lit(version)).select("tree_id", "slots").dropDuplicates(["tree_id"])
    runes = (
        trees.select("tree_id", F.posexplode("slots").alias("slot", "s"))
        .select("tree_id", "slot", F.posexplode("s.runes").alias("rune_pos", "r"))
    )
    order = F.struct("tree_id", "slot", "rune_pos")
    return runes.groupBy(F.col("r.id").alias("rune_id")).agg(
        F.max_by(F.struct(F.col("r.name").alias("rune_name"), "tree_id", "slot"), order).alias("last")
    ).select("rune_id", "last.rune_name", "last.tree_id", F.col("last.slot").cast("int").alias("slot"))
