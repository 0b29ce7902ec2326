"""Ingest raw extracts into source tables with declared schemas, skipping loaded targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .tables import read_if_exists, read_source


def guarded_load(rows: DataFrame, target: str, min_rows: int | None = None) -> tuple[int, bool]:
    """Load ``rows`` into the Parquet table at ``target`` unless it already holds enough rows.

    A target holding at least ``min_rows`` rows (default: as many as ``rows``)
    is taken as loaded and skipped.  One that holds fewer gets only the rows it
    lacks, so a grown extract doesn't repeat what was loaded before.  Returns (rows written, skipped).
    """
    spark = rows.sparkSession
    existing = read_if_exists(spark, target)
    stored = 0 if existing is None else existing.count()
    needed = min_rows
    if needed is None:
        needed = rows.count() if stored else 1
    if stored and stored >= needed:
        return 0, True
    missing = rows if existing is None else rows.exceptAll(existing.select(*rows.columns))
    missing.write.mode("append").parquet(target)
    return spark.read.parquet(target).count() - stored, False


def ingest_sources(spark: SparkSession, inputs: Mapping[str, str], target_root: str) -> DataFrame:
    """Read each named extract with its declared schema and load it into ``target_root/<name>``.

    Absent columns get their declared defaults; NULLs present in a file stay;
    values are not trimmed, recased or deduplicated.  Returns one row per
    input: rows read, rows written and whether the target was skipped.
    """
    report = []
    for name, path in inputs.items():
        rows = read_source(spark, path, name)
        read_count = rows.count()
        written, skipped = guarded_load(rows, f"{target_root.rstrip('/')}/{name}", read_count)
        report.append((name, read_count, written, skipped))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, "
                                         "skipped boolean")
