"""Fact rows and their incremental, re-runnable loads.

A fact's own key is the source row id (activity_id, session_id,
notification_id): unique per distinct source row and stable across
reruns and repartitioning.  Loads read a high-water mark, take the source
slice from ``mark - lookback`` on (a literal filter, pushed to the Parquet
scan), drop rows whose key is already stored, append, and only then record
the new mark.  A retry after a failure between the append and the state
write therefore adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_key
from .dimensions import ntz_literal
from .store import Warehouse

FLOOR = dt.datetime(1900, 1, 1)
STATE_TABLE = "etl_metadata"

DAILY_FACT_COLUMNS = ("fact_sk", "date_id", "user_id", "user_sk", "lessons_completed", "xp_gained",
                      "time_spent_minutes", "streak_days", "daily_goal_met", "premium_active",
                      "churn_flag", "created_at")
SESSION_FACT_COLUMNS = ("fact_session_sk", "session_id", "date_id", "user_sk", "user_course_sk",
                        "session_start", "session_end", "exercises_completed", "accuracy_percentage",
                        "skill_practiced", "hearts_lost", "gems_earned", "created_at")
NOTIFICATION_FACT_COLUMNS = ("fact_notification_sk", "notification_id", "date_id", "user_sk",
                             "notification_type_sk", "opened", "clicked", "response_time_seconds",
                             "channel", "created_at")


def month_of(date_id: str = "date_id") -> Column:
    """yyyyMM of a yyyyMMdd key."""
    return (F.col(date_id) / 100).cast("int")


def daily_activity_fact(activity: DataFrame, user_keys: DataFrame, labels: DataFrame,
                        run_ts: dt.datetime) -> DataFrame:
    """Daily fact rows: date key, current user key and the user's present churn flag."""
    flags = labels.select("user_id", "churn_flag")
    j = activity.join(user_keys, "user_id", "left").join(flags, "user_id", "left")
    return j.select(F.col("activity_id").alias("fact_sk"), date_key("activity_date").alias("date_id"),
                    "user_id", "user_sk", "lessons_completed", "xp_gained", "time_spent_minutes",
                    "streak_days", "daily_goal_met", "premium_active", "churn_flag",
                    ntz_literal(run_ts).alias("created_at"))


def session_fact(sessions: DataFrame, user_keys: DataFrame, user_courses: DataFrame,
                 run_ts: dt.datetime) -> DataFrame:
    """Session fact rows: date of start (else end), current user key, enrolment key when it exists."""
    enrolments = (user_courses.select(F.col("user_course_id").alias("__uc")).distinct()
                  .withColumn("__known", F.lit(True)))
    j = (sessions.join(user_keys, "user_id", "left")
         .join(enrolments, F.col("user_course_id") == F.col("__uc"), "left"))
    day = F.to_date(F.coalesce("session_start", "session_end"))
    return j.select(F.col("session_id").alias("fact_session_sk"), "session_id", date_key(day).alias("date_id"),
                    "user_sk", F.when(F.col("__known"), F.col("user_course_id")).alias("user_course_sk"),
                    "session_start", "session_end", "exercises_completed", "accuracy_percentage",
                    "skill_practiced", "hearts_lost", "gems_earned", ntz_literal(run_ts).alias("created_at"))


def notification_fact(notifications: DataFrame, user_keys: DataFrame, dim_type: DataFrame,
                      run_ts: dt.datetime) -> DataFrame:
    """Notification fact rows: date, current user and notification-type keys (exact type match)."""
    types = dim_type.select("notification_type", "notification_type_sk")
    j = notifications.join(user_keys, "user_id", "left").join(types, "notification_type", "left")
    return j.select(F.col("notification_id").alias("fact_notification_sk"), "notification_id",
                    date_key(F.to_date("sent_date")).alias("date_id"), "user_sk", "notification_type_sk",
                    "opened", "clicked", "response_time_seconds", "channel",
                    ntz_literal(run_ts).alias("created_at"))


@dataclass
class FactLoad:
    """How one fact is loaded from its source."""
    table: str
    source_key: str
    fact_key: str
    event_date: str          # a date or timestamp column of the source, for slicing
    event_ts: Callable[[], Column]  # the event time recorded as the high-water mark
    build: Callable[[DataFrame], DataFrame]
    fallback: str | None = None  # sliced by where event_date is NULL


def read_watermark(state: DataFrame | None, job: str, table: str) -> dt.datetime:
    """Last recorded high-water mark of (job, table), or 1900-01-01 before the first load."""
    if state is None:
        return FLOOR
    row = (state.where((F.col("job_name") == job) & (F.col("table_name") == table))
           .agg(F.max("high_water_ts").alias("m")).first())
    return row["m"] if row is not None and row["m"] is not None else FLOOR


def record_load(spark, state: DataFrame | None, job: str, table: str, mark: dt.datetime,
                rows: int, run_ts: dt.datetime) -> DataFrame:
    """Upsert the (job, table) state row: high-water mark, rows appended, load time."""
    new = spark.createDataFrame(
        [(job, table, mark, int(rows), run_ts)],
        "job_name string, table_name string, high_water_ts timestamp_ntz, "
        "last_rows_processed bigint, last_load_ts timestamp_ntz")
    if state is None:
        return new
    kept = state.join(new.select("job_name", "table_name"), ["job_name", "table_name"], "left_anti")
    return kept.unionByName(new)


def clustered(facts: DataFrame, spark, user_col: str = "user_sk") -> DataFrame:
    """Lay fact rows out by month, then user: contiguous ranges per task, sorted by user within.

    Written with ``partitionBy("month")``, each month is a folder whose files
    cover narrow user ranges, so date filters prune folders and user filters
    prune row groups by their min/max statistics.  Ranges also end between the
    rows of one user, so a heavy user's month is split over several tasks.
    """
    return (facts.repartitionByRange("month", user_col, F.xxhash64(*facts.columns))
            .sortWithinPartitions("month", user_col))


def incremental_slice(df: DataFrame, col: str, since: dt.datetime, fallback: str | None = None) -> DataFrame:
    """Rows at or after ``since`` by a date or timestamp column, as a literal filter the scan can push.

    Where ``col`` is NULL, ``fallback`` decides, if given.
    """
    def reached(name: str) -> Column:
        return F.col(name) >= (F.lit(since.date()) if dict(df.dtypes)[name] == "date" else ntz_literal(since))
    if fallback is None:
        return df.where(reached(col))
    return df.where(reached(col) | (F.col(col).isNull() & reached(fallback)))


def load_fact(wh: Warehouse, spec: FactLoad, source: DataFrame, job: str, run_ts: dt.datetime,
              lookback_days: int | None = 31) -> tuple[int, dt.datetime]:
    """Append new source rows to a fact and record the load; returns (rows appended, new mark).

    Rows more than ``lookback_days`` behind the mark are not looked at; with
    None, all rows are.
    """
    state = wh.read(STATE_TABLE)
    mark = read_watermark(state, job, spec.table)
    since = FLOOR if lookback_days is None or mark == FLOOR else mark - dt.timedelta(days=lookback_days)
    recent = incremental_slice(source, spec.event_date, since, spec.fallback)
    candidates = recent.distinct()

    def stored_months() -> DataFrame | None:
        stored = wh.read_fact(spec.table)
        return None if stored is None else stored.where(F.col("month") >= since.year * 100 + since.month)

    stored = stored_months()
    before = 0 if stored is None else stored.count()
    if stored is not None:
        candidates = candidates.join(stored.select(F.col(spec.fact_key).alias(spec.source_key)),
                                     spec.source_key, "left_anti")
    built = spec.build(candidates).withColumn("month", month_of())
    out = clustered(built, wh.spark, "user_id" if "user_id" in built.columns else "user_sk")
    wh.append_fact(spec.table, out, partition_by=["month"])
    # Counting by month folder reads file footers only, and the newest event time a single column,
    # so the rows needn't be kept in memory or on disk for either.
    written = stored_months()
    appended = 0 if written is None else written.count() - before
    newest = recent.agg(F.max(spec.event_ts()).cast("timestamp_ntz").alias("hw")).first()["hw"]
    high = mark if newest is None else max(mark, newest)
    new_state = record_load(wh.spark, state, job, spec.table, high, appended, run_ts)
    wh.write_version(STATE_TABLE, new_state)
    return appended, high
