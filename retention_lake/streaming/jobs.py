"""Runnable streaming jobs: each processes all available input twice (a stop and a restart)
against one checkpoint and returns the sink's final contents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import loads
from ..plans.dimensions import current_user_keys
from ..plans.facts import NOTIFICATION_FACT_COLUMNS, SESSION_FACT_COLUMNS
from ..plans.store import Warehouse
from ..session import new_work_dir
from ..sources.tables import Sources
from . import pipelines

RUNS = 2


def _user_dimension(spark: SparkSession, s: Sources) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, "stream_dims"))
    loads.refresh_dim_user_scd2(wh, [loads.UserExtract(s.users, dt.datetime(2025, 8, 31)),
                                     loads.UserExtract(s.users_next, dt.datetime(2025, 9, 1))])
    return wh


def stream_daily_notification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    root = new_work_dir(spark, "notification_metrics")
    for _ in range(RUNS):
        writer = pipelines.start_notification_metrics(spark, s.path("notifications"), f"{root}/sink",
                                                      f"{root}/checkpoint")
    return pipelines.daily_notification_metrics(writer.result(spark))


def stream_notification_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    wh = _user_dimension(spark, s)
    loads.refresh_notification_types(wh, s.notifications)
    root = new_work_dir(spark, "notification_facts")
    run_ts = dt.datetime.now().replace(microsecond=0)
    for _ in range(RUNS):
        writer = pipelines.start_notification_facts(
            spark, s.path("notifications"), current_user_keys(wh.read("dim_user")),
            wh.read("dim_notification_type"), f"{root}/sink", f"{root}/checkpoint", run_ts)
    cols = [c for c in NOTIFICATION_FACT_COLUMNS if c not in ("fact_notification_sk", "created_at")]
    return writer.result(spark).select(*cols)


def stream_session_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    wh = _user_dimension(spark, s)
    root = new_work_dir(spark, "session_facts")
    run_ts = dt.datetime.now().replace(microsecond=0)
    for _ in range(RUNS):
        writer = pipelines.start_session_facts(
            spark, s.path("sessions"), current_user_keys(wh.read("dim_user")), s.user_courses,
            f"{root}/sink", f"{root}/checkpoint", run_ts)
    cols = [c for c in SESSION_FACT_COLUMNS if c not in ("fact_session_sk", "created_at")]
    return writer.result(spark).select(*cols)


def stream_activity_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    root = new_work_dir(spark, "activity_upsert")
    for _ in range(RUNS):
        writer = pipelines.start_activity_upsert(spark, s.path("daily_activity"), f"{root}/sink",
                                                 f"{root}/checkpoint")
    return writer.result(spark).select("user_id", "activity_date", "activity_id", "lessons_completed",
                                       "xp_gained", "time_spent_minutes", "streak_days", "daily_goal_met",
                                       "premium_active")
