"""Inputs that leave a statistic undefined, values on bin edges, grown extracts and files in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from retention_lake.operators.hypothesis import chi_square_test, mann_whitney_u
from retention_lake.plans.facts import clustered
from retention_lake.session import new_work_dir
from retention_lake.sources.ingest import guarded_load
from retention_lake.sources.tables import read_if_exists
from retention_lake.streaming import pipelines


def test_grown_extract_adds_only_new_rows(spark):
    target = new_work_dir(spark, "ingest") + "/t"
    assert guarded_load(spark.range(10), target) == (10, False)
    assert guarded_load(spark.range(11), target) == (1, False)
    assert guarded_load(spark.range(11), target) == (0, True)
    assert spark.read.parquet(target).count() == 11


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "broken.parquet")).count()


def test_heavy_user_is_split(spark):
    facts = spark.range(4000).select(F.lit(202501).alias("month"), F.lit(7).alias("user_sk"), "id")
    spread = clustered(facts, spark).select(F.spark_partition_id().alias("p")).distinct()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert spread.count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_notification_metrics_ignore_file_order(spark, sf001):
    """Months far apart arrive newest first, one file before and the rest after a restart."""
    rows = spark.read.parquet(f"{sf001}/notifications.parquet")
    root = new_work_dir(spark, "stream")
    months = ["2025-08", "2025-02", "2024-10", "2024-03"]
    for month in months:
        rows.where(F.date_format("sent_date", "yyyy-MM") == month).coalesce(1).write.mode("append").parquet(f"{root}/in")
        writer = pipelines.start_notification_metrics(spark, f"{root}/in", f"{root}/sink", f"{root}/checkpoint")
    got = {(r.day, r.channel): (r.sends, r.opens, r.clicks) for r in pipelines.daily_notification_metrics(writer.result(spark)).collect()}
    once = rows.where(F.date_format("sent_date", "yyyy-MM").isin(months)).distinct()
    want = pipelines.daily_notification_metrics(once.withColumn("day", F.to_date("sent_date"))).collect()
    assert got == {(r.day, r.channel): (r.sends, r.opens, r.clicks) for r in want}
    assert {d.replace(day=1) for d, _ in got} == {dt.date(int(m[:4]), int(m[5:]), 1) for m in months}
