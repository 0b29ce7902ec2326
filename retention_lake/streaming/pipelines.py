"""Streaming pipelines over file sources: notification metrics, fact appends, activity upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.facts import month_of, notification_fact, session_fact
from ..sources.schemas import SOURCE_SCHEMAS
from .sinks import InsertIfAbsentSink, KeepLowestSink


def watch_pattern(path: str) -> str:
    """A file-stream source watches a folder or a glob; a single extract file becomes a one-file glob."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stream of the Parquet files at ``path`` (folder, glob or file) with the table's declared schema."""
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(watch_pattern(path))


def run_available(stream_writer) -> StreamingQuery:
    """Process everything available now, then stop; progress stays in the checkpoint."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _notification_day(rows: DataFrame) -> DataFrame:
    day = F.to_date("sent_date")
    return rows.select("notification_id", day.alias("day"), "channel", "opened", "clicked",
                       (F.year(day) * 100 + F.month(day)).alias("month"))


def daily_notification_metrics(notifications: DataFrame) -> DataFrame:
    """Per (day, channel) sends, opens and clicks; NULL channel is its own group."""
    return (notifications.groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("sends"), F.count(F.when(F.col("opened"), 1)).alias("opens"),
                 F.count(F.when(F.col("clicked"), 1)).alias("clicks")))


def start_notification_metrics(spark: SparkSession, source_path: str, sink: str,
                               checkpoint: str) -> InsertIfAbsentSink:
    """Store each notification once, in the few columns that ``daily_notification_metrics`` counts.

    Repeats are found among the stored ids of the same months.  No watermark
    is used, so the result doesn't depend on the order in which files arrive.
    """
    writer = InsertIfAbsentSink(sink, ["notification_id"], _notification_day)
    run_available(file_stream(spark, source_path, "notifications").writeStream.foreachBatch(writer)
                  .option("checkpointLocation", checkpoint))
    return writer


def start_notification_facts(spark: SparkSession, source_path: str, user_keys: DataFrame,
                             dim_type: DataFrame, sink: str, checkpoint: str,
                             run_ts: dt.datetime) -> InsertIfAbsentSink:
    """Key each new notification against static dimensions and append it exactly once."""
    def build(rows: DataFrame) -> DataFrame:
        return notification_fact(rows, user_keys, dim_type, run_ts).withColumn("month", month_of())
    writer = InsertIfAbsentSink(sink, ["notification_id"], build)
    run_available(file_stream(spark, source_path, "notifications").writeStream.foreachBatch(writer)
                  .option("checkpointLocation", checkpoint))
    return writer


def start_session_facts(spark: SparkSession, source_path: str, user_keys: DataFrame,
                        user_courses: DataFrame, sink: str, checkpoint: str,
                        run_ts: dt.datetime) -> InsertIfAbsentSink:
    """Key each new session against static dimensions and append it exactly once."""
    def build(rows: DataFrame) -> DataFrame:
        return session_fact(rows, user_keys, user_courses, run_ts).withColumn("month", month_of())
    writer = InsertIfAbsentSink(sink, ["session_id"], build)
    run_available(file_stream(spark, source_path, "sessions").writeStream.foreachBatch(writer)
                  .option("checkpointLocation", checkpoint))
    return writer


def start_activity_upsert(spark: SparkSession, source_path: str, sink: str, checkpoint: str) -> KeepLowestSink:
    """Daily activity keyed by (user_id, activity_date); the lowest activity_id per key is kept."""
    writer = KeepLowestSink(sink, ["user_id", "activity_date"], "activity_id", "activity_date")
    rows = file_stream(spark, source_path, "daily_activity").where(F.col("user_id").isNotNull()).drop(
        "leaderboard_rank")
    run_available(rows.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))
    return writer
