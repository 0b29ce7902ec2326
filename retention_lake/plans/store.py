"""A folder of Parquet tables for the warehouse, with versioned rewrites.

Plain Parquet has no MERGE and cannot overwrite a table that the same job
reads.  Rewritten tables (dimensions, load state) are therefore written to a
new version folder, and a small pointer table records each table's current
version; the pointer row is appended only after the version is complete, so
a failed write leaves the previous version current.  Facts are append-only
and live in one folder each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_if_exists

_POINTER = "_versions"
#: Tables that are appended to in one folder.
FACTS = ("fact_daily_activity", "fact_session", "fact_notification")


class Warehouse:
    """Tables under ``root``: ``root/<table>/v=<n>`` for versioned tables, ``root/<table>`` for facts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, int] | None = None

    def _pointer(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/{_POINTER}")

    def current_version(self, table: str) -> int | None:
        """Latest version of ``table``; the small pointer table is read once per Warehouse object."""
        if self._versions is None:
            pointer = self._pointer()
            rows = [] if pointer is None else pointer.groupBy("table_name").agg(F.max("version").alias("v")).collect()
            self._versions = {r["table_name"]: int(r["v"]) for r in rows}
        return self._versions.get(table)

    def read(self, table: str) -> DataFrame | None:
        """The current version of a versioned table, or None before its first write."""
        version = self.current_version(table)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/v={version}")

    def write_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it read back."""
        version = (self.current_version(table) or 0) + 1
        path = f"{self.root}/{table}/v={version}"
        df.write.mode("overwrite").parquet(path)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(table, version, stamp)],
                                    "table_name string, version int, written_at timestamp_ntz")
         .write.mode("append").parquet(f"{self.root}/{_POINTER}"))
        self._versions[table] = version
        return self.spark.read.parquet(path)

    def fact_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read_fact(self, table: str) -> DataFrame | None:
        return read_if_exists(self.spark, self.fact_path(table))

    def append_fact(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.fact_path(table))

    def tables(self) -> dict[str, str]:
        """The folder of each table's current version, and of each fact, by table name."""
        self.current_version("")
        found = {t: f"{self.root}/{t}/v={v}" for t, v in self._versions.items()}
        return found | {t: self.fact_path(t) for t in FACTS if read_if_exists(self.spark, self.fact_path(t)) is not None}

    def ensure_tables(self, database: str) -> list[str]:
        """Make every table readable as ``database.table``, and return those names.

        The database and missing tables are created; a table that has a newer
        version since then is pointed at it.  The catalog only refers to the
        warehouse's files: dropping a table there removes none of them.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}'")
        names = []
        for table, path in sorted(self.tables().items()):
            name = f"{database}.{table}"
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
            else:
                self.spark.catalog.createTable(name, path=path, source="parquet")
            names.append(name)
        return names
