"""Physical plans: filters reach the Parquet scan, only needed columns are read, no Python in analyses."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from retention_lake import jobs
from retention_lake.operators.activity import distinct_rows
from retention_lake.operators.lifecycle import next_session_waits
from retention_lake.operators.snapshots import churn_snapshots
from retention_lake.plans import loads
from retention_lake.plans.facts import incremental_slice
from retention_lake.plans.store import Warehouse
from retention_lake.session import new_work_dir
from retention_lake.sources.tables import Sources
from retention_lake.streaming.sinks import KeepLowestSink


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_high_water_filter_is_pushed_to_the_scan(spark, sf001):
    s = Sources(spark, sf001)
    plan = _plan(incremental_slice(s.notifications, "sent_date", dt.datetime(2025, 7, 31))
                 .select("notification_id", "sent_date"))
    assert "GreaterThanOrEqual(sent_date" in plan
    assert "ReadSchema: struct<notification_id:bigint,sent_date:timestamp_ntz>" in plan


def test_analyses_stay_in_the_jvm(spark, sf001):
    for name in ("churn_rate_by_segment", "activity_streaks", "daily_engagement_summary", "user_features"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_repeated_rows_are_sought_after_the_shuffle(spark, sf001):
    plan = _plan(distinct_rows(Sources(spark, sf001).daily_activity, "activity_id", "user_id"), "simple")
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_snapshots_are_counted_where_the_streaks_of_their_user_are(spark, sf001):
    s = Sources(spark, sf001)
    plan = _plan(churn_snapshots(s.users, s.daily_activity, s.sessions, s.notifications), "simple")
    assert "Exchange" not in plan[:plan.index("Window")]


def test_keyed_table_sorts_rows_only_after_dealing_them_by_date(spark, sf001):
    sink = KeepLowestSink(new_work_dir(spark, "planned"), ["user_id", "activity_date"], "activity_id", "activity_date")
    plan = _plan(sink._best(Sources(spark, sf001).daily_activity), "simple")
    assert plan.count("Exchange") == 1 and plan.rindex("Sort ") < plan.index("Exchange rangepartitioning(activity_date")


def test_next_sessions_are_sought_in_a_fixed_number_of_tasks(spark, sf001):
    s = Sources(spark, sf001)
    plan = _plan(next_session_waits(s.notifications, s.sessions), "simple")
    assert re.search(r"hashpartitioning\(user_id#\d+L, day#\d+, 8\), REPARTITION_BY_NUM", plan)


def test_coverage_counts_each_key_by_itself(spark):
    wh = Warehouse(spark, new_work_dir(spark, "covered"))
    for table, key in (("dim_date", "date_id"), ("dim_user", "user_sk"), ("dim_notification_type", "notification_type_sk")):
        wh.write_version(table, spark.createDataFrame([(1,), (2,)], f"{key} long"))
    day = dt.date(2025, 5, 1)
    wh.append_fact("fact_daily_activity", spark.createDataFrame(
        [(day, 1, 1), (day, 1, 9), (day, 2, None), (day, None, 9)], "activity_date date, date_id long, user_sk long"))
    coverage = loads.key_coverage(wh, spark.createDataFrame([], "user_course_id long"))
    assert [tuple(r) for r in coverage.select("rows", "with_date", "with_user", "with_enrolment").collect()] == [(4, 3, 1, None)]
    assert not re.search(r"keys=\[[^\]]*date_id[^\]]*user_sk", _plan(coverage, "simple"))


def test_missing_rows_are_shuffled_once(spark, sf001):
    sessions, threshold = Sources(spark, sf001).sessions, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for stored keys too many to broadcast
    try:
        plan = _plan(loads.missing_rows(sessions, sessions.where("session_start < '2025-06-01'"), ["session_id"]), "simple")
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2  # the rows, and the stored keys
