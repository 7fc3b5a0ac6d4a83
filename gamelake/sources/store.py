"""The table store: Parquet tables for the five match tables and the models
built on them.

Every table is a folder of versions, and its content is the newest complete
one (Spark marks a finished write with ``_SUCCESS``).  Replacing a table
writes a new version and then points the catalog table at it, so a crash
leaves the old rows in place, a reader never sees half a table, and the new
rows may be computed from the old ones.

Parquet tables have no primary keys, ``MERGE`` or ``DELETE``.  Declared keys
are kept by construction and by :meth:`TableStore.append_new`, which appends
only rows whose key is not stored yet (a left anti-join against the stored
keys).  Loads write ``matches`` last, so the high-water mark never passes a
batch whose other tables are unwritten; replaying a crashed load repairs it.
A single writer per store is assumed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.schemas import TABLE_KEYS, TABLES


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a glob pattern, on any file system Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


class TableStore:
    """A folder of Parquet tables, one sub-folder per table.

    With ``buckets`` the five match tables are catalog tables over those
    folders, bucketed and sorted by ``match_id``: joins between them on
    ``match_id`` (every report joins two or three) then read matching
    buckets side by side instead of shuffling both tables.

    Catalog tables are in ``database``, by default one named after ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, database: str | None = None):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.database = database or "gamelake_" + hashlib.sha1(os.path.abspath(root or ".").encode()).hexdigest()[:12]
        self._registered: dict[str, str] = {}
        self._replaced: list[str] = []
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def location(self, name: str) -> str | None:
        """The folder of a table's newest complete version, if it has one."""
        done = matching_paths(self.spark, os.path.join(self.path(name), "v*", "_SUCCESS"))
        return os.path.dirname(max(done)) if done else None

    def _next_version(self, name: str) -> str:
        current = self.location(name)
        number = int(os.path.basename(current)[1:].split("-")[0]) + 1 if current else 0
        return os.path.join(self.path(name), f"v{number:010d}-{uuid.uuid4().hex[:8]}")

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def _bucketed(self, name: str) -> bool:
        return self.buckets is not None and name in TABLES

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def register(self, name: str) -> None:
        """Point the catalog table at the current version; make it where it is missing or has other columns."""
        location, table = self.location(name), self.qualified(name)
        if self._registered.get(name) == location:
            # Rows may have been appended by way of another session, as a stream's batches are.
            self.spark.catalog.refreshTable(table)
            return
        self._registered[name] = location
        columns = self.spark.read.parquet(location).schema if name not in TABLES else TABLES[name]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self.spark.catalog.tableExists(table):
            known = self.spark.table(table).schema
            if [(f.name, f.dataType) for f in known] == [(f.name, f.dataType) for f in columns]:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return
            # Its files stay: the table only refers to them.
            self.spark.sql(f"DROP TABLE {table}")
        listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        dealt = f"CLUSTERED BY (match_id) SORTED BY (match_id) INTO {self.buckets} BUCKETS" if self._bucketed(name) else ""
        self.spark.sql(f"CREATE TABLE {table} ({listed}) USING parquet {dealt} LOCATION '{location}'")

    def create_tables(self) -> None:
        """Create the five tables empty, with their declared schemas, if absent."""
        for name in TABLES:
            if not self.exists(name):
                self.truncate(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table as it is now; lower-case its column names."""
        if self._bucketed(name):
            self.register(name)
            df = self.spark.table(self.qualified(name))
            return df.toDF(*[c.lower() for c in df.columns])
        schema = schema if schema is not None else TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.location(name))
        return df.toDF(*[c.lower() for c in df.columns])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in TABLES}

    def append_new(self, name: str, rows: DataFrame, keys: list[str] | None = None) -> None:
        """Append the rows whose declared key is not stored yet.

        ``rows`` must already be unique on the key.  Appending adds new files
        only, so the anti-join may read the folder it appends to: the stored
        files are listed when the job is planned.
        """
        keys = keys or TABLE_KEYS[name]
        schema = TABLES.get(name)
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if not self.exists(name):
            self.overwrite(name, rows)
            return
        new = rows.join(self.read(name).select(*keys), keys, "left_anti").select(*rows.columns)
        if self._bucketed(name):
            new.write.insertInto(self.qualified(name))
        else:
            new.write.mode("append").parquet(self.location(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows by those of ``df``, which may read the table itself."""
        before, target = self.location(name), self._next_version(name)
        if self._bucketed(name):
            rows = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])
            # The catalog writes buckets; this name for the new files goes once they are written.
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            passing = self.qualified(f"{name}_{uuid.uuid4().hex[:8]}")
            rows.write.bucketBy(self.buckets, "match_id").sortBy("match_id").option("path", target).saveAsTable(passing)
            self.spark.sql(f"DROP TABLE {passing}")
            self.register(name)
        else:
            df.write.parquet(target)
        self._written.add(target)
        if before in self._written:
            self._replaced.append(before)

    def drop_replaced(self) -> None:
        """Delete versions that this object wrote and has replaced since.  DataFrames that still read them fail."""
        for path in self._replaced:
            jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        self._replaced.clear()

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        self.overwrite(name, self.spark.createDataFrame([], TABLES[name]))

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as catalog table ``name``, in place of the last one; any session finds it by name.

        The returned rows stay those of this version when the table is replaced again.
        """
        self.overwrite(name, df)
        self.register(name)
        return self.spark.read.parquet(self.location(name))

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a view named ``name`` (recomputed on every read)."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)


def models_store(spark: SparkSession) -> TableStore:
    """Where models and reports are kept under fixed names: database ``gamelake``, in the warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return TableStore(spark, os.path.join(warehouse, "gamelake_models"), database="gamelake")
