"""Warehouse loads: reruns change nothing, split runs equal one run, streams equal batch loads."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from retention_lake import jobs
from retention_lake.plans import loads
from retention_lake.plans.dimensions import dates_outside, dim_date
from retention_lake.plans.erasure import Owned, closed_accounts, erase_accounts
from retention_lake.plans.facts import DAILY_FACT_COLUMNS, NOTIFICATION_FACT_COLUMNS
from retention_lake.plans.reports import engagement_report
from retention_lake.plans.store import Warehouse
from retention_lake.session import new_work_dir
from retention_lake.sources.tables import Sources
from retention_lake.streaming import jobs as stream_jobs
from retention_lake.streaming.sinks import KeepLowestSink

RUN = dt.datetime(2026, 1, 1)


def _sources(spark, folder, activity_filter=None):
    s = Sources(spark, folder)
    activity = s.daily_activity if activity_filter is None else s.daily_activity.where(activity_filter)
    return loads.Sources(s.languages, s.courses,
                         [loads.UserExtract(s.users, dt.datetime(2025, 8, 31)),
                          loads.UserExtract(s.users_next, dt.datetime(2025, 9, 1))],
                         s.user_courses, activity, s.sessions, s.notifications, s.churn_labels)


def _facts(wh, table, cols):
    return sorted((tuple(r) for r in wh.read_fact(table).select(*cols).collect()), key=repr)


def test_gold_load_rerun_and_split_runs(spark, odd_dir):
    full = Warehouse(spark, new_work_dir(spark, "wh_full"))
    state = loads.gold_load(full, _sources(spark, odd_dir), RUN).collect()
    assert {r.table_name for r in state} == {"fact_daily_activity", "fact_session", "fact_notification"}
    counts = {r.table_name: r.last_rows_processed for r in state}
    distinct = Sources(spark, odd_dir).daily_activity.select("activity_id").distinct().count()
    assert counts["fact_daily_activity"] == distinct

    again = loads.gold_load(full, _sources(spark, odd_dir), RUN + dt.timedelta(days=1)).collect()
    assert {r.table_name: r.last_rows_processed for r in again} == {t: 0 for t in counts}
    assert {r.table_name: r.high_water_ts for r in again} == {r.table_name: r.high_water_ts for r in state}
    assert full.read("etl_metadata").count() == 3

    split = Warehouse(spark, new_work_dir(spark, "wh_split"))
    loads.gold_load(split, _sources(spark, odd_dir, F.col("activity_date") < F.lit(dt.date(2025, 3, 1))), RUN)
    loads.gold_load(split, _sources(spark, odd_dir), RUN)
    cols = [c for c in DAILY_FACT_COLUMNS if c not in ("fact_sk", "created_at")]
    assert _facts(split, "fact_daily_activity", cols) == _facts(full, "fact_daily_activity", cols)


def test_fact_user_keys_point_at_current_versions(spark, odd_dir):
    wh = Warehouse(spark, new_work_dir(spark, "wh_keys"))
    loads.gold_load(wh, _sources(spark, odd_dir), RUN, only="fact_daily_activity")
    fact = wh.read_fact("fact_daily_activity")
    current = wh.read("dim_user").where("is_current").select("user_id", F.col("user_sk").alias("cur"))
    bad = fact.join(current, "user_id", "left").where(~F.col("user_sk").eqNullSafe(F.col("cur")))
    assert bad.count() == 0
    one_current = wh.read("dim_user").where("is_current").groupBy("user_id").count().where("count > 1")
    assert one_current.count() == 0


def test_append_missing_facts_second_topup_inserts_nothing(spark, odd_dir):
    s = Sources(spark, odd_dir)
    wh = Warehouse(spark, new_work_dir(spark, "wh_topup"))
    sources = {"daily_activity": s.daily_activity, "sessions": s.sessions, "notifications": s.notifications}
    first = {r.table_name: r for r in loads.append_missing_facts(wh, sources).collect()}
    assert first["fact_session"].rows_inserted == s.sessions.distinct().count()
    second = {r.table_name: r.rows_inserted for r in loads.append_missing_facts(wh, sources).collect()}
    assert second == {t: 0 for t in first}


def test_notification_stream_equals_batch_load_and_survives_restart(spark, odd_dir):
    streamed = stream_jobs.stream_notification_facts(spark, odd_dir)
    batch = jobs.fact_notification_load(spark, odd_dir)
    cols = [c for c in NOTIFICATION_FACT_COLUMNS if c not in ("fact_notification_sk", "created_at")]
    got = sorted((tuple(r) for r in streamed.select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in batch.select(*cols).collect()), key=repr)
    assert got == want
    assert streamed.select("notification_id").distinct().count() == streamed.count()


def test_activity_upsert_keeps_lowest_activity_id(spark, odd_dir):
    got = stream_jobs.stream_activity_upsert(spark, odd_dir)
    src = Sources(spark, odd_dir).daily_activity.where("user_id IS NOT NULL")
    want = src.groupBy("user_id", "activity_date").agg(F.min("activity_id").alias("activity_id"))
    assert sorted(map(tuple, got.select("user_id", "activity_date", "activity_id").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_stream_metrics_equal_batch_counts(spark, odd_dir):
    got = stream_jobs.stream_daily_notification_metrics(spark, odd_dir)
    n = Sources(spark, odd_dir).notifications.distinct()
    want = n.groupBy(F.to_date("sent_date").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("sends"), F.count(F.when(F.col("opened"), 1)).alias("opens"),
        F.count(F.when(F.col("clicked"), 1)).alias("clicks"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_late_rows_are_listed_then_loaded_by_a_reconciling_run(spark, odd_dir):
    """Activity before March arrives after the rest, far behind the mark."""
    wh = Warehouse(spark, new_work_dir(spark, "wh_late"))
    march, fact = F.lit(dt.date(2025, 3, 1)), "fact_daily_activity"
    loads.gold_load(wh, _sources(spark, odd_dir, F.col("activity_date") >= march), RUN, only=fact)
    every = _sources(spark, odd_dir)
    loads.gold_load(wh, every, RUN, only=fact)
    late = {r.source_key for r in loads.late_rows(wh, every).where(F.col("table_name") == fact).collect()}
    assert late == {r[0] for r in every.daily_activity.where(F.col("activity_date") < march).select("activity_id").collect()}
    assert late
    state = loads.gold_load(wh, every, RUN, lookback_days=None, only=fact).first()
    assert state.last_rows_processed == len(late)
    assert loads.late_rows(wh, every).where(F.col("table_name") == fact).count() == 0
    assert wh.read_fact(fact).count() == every.daily_activity.distinct().count()


def test_session_fact_keeps_source_values(spark, odd_dir):
    got = jobs.fact_session_load(spark, odd_dir)
    same = ["session_id", "session_start", "session_end", "exercises_completed", "accuracy_percentage",
            "skill_practiced", "hearts_lost", "gems_earned"]
    s = Sources(spark, odd_dir)
    assert sorted(map(repr, got.select(*same).collect())) == sorted(map(repr, s.sessions.distinct().select(*same).collect()))
    assert got.where("date_id <> CAST(date_format(coalesce(session_start, session_end), 'yyyyMMdd') AS INT)").count() == 0
    known = s.sessions.distinct().join(s.user_courses.select("user_course_id").distinct(), "user_course_id", "left_semi")
    assert got.where("user_course_sk IS NOT NULL").count() == known.count()


def test_simplified_facts_join_the_dimensions_by_key(spark, odd_dir):
    wh, src = Warehouse(spark, new_work_dir(spark, "wh_simple")), _sources(spark, odd_dir)
    dates = [dt.date(2025, 8, 31), dt.date(2025, 9, 1)]
    counts = {r.table_name: r.row_count for r in loads.simplified_load(wh, src, dates).collect()}
    assert counts["fact_notification"] == src.notifications.where("notification_id IS NOT NULL").distinct().count()
    users, notes = wh.read("dim_user").select("user_sk", F.col("user_id").alias("u")), wh.read_fact("fact_notification")
    joined = notes.join(users, "user_sk").join(wh.read("dim_date"), "date_id").join(
        wh.read("dim_notification_type").withColumnRenamed("notification_type", "t"), "notification_type_sk")
    assert joined.where("u = user_id AND full_date = date(sent_date) AND t = notification_type").count() == joined.count() > 0
    assert {r.table_name: r.row_count for r in loads.simplified_load(wh, src, dates).collect()} == counts


def test_keyed_stream_table_holds_one_row_per_key_after_each_batch(spark):
    sink = KeepLowestSink(new_work_dir(spark, "keyed"), ["user_id", "day"], "id", "day")
    jan, feb = dt.date(2025, 1, 5), dt.date(2025, 2, 5)
    first, second = [(1, jan, 5), (1, jan, 7), (2, jan, 3)], [(1, jan, 4), (2, jan, 8), (1, feb, 9)]
    for batch_id, rows, want in ((0, first, [(1, jan, 5), (2, jan, 3)]),
                                 (1, second, [(1, jan, 4), (1, feb, 9), (2, jan, 3)]),
                                 (1, second, [(1, jan, 4), (1, feb, 9), (2, jan, 3)])):  # replayed
        sink(spark.createDataFrame(rows, "user_id long, day date, id long"), batch_id)
        assert sorted(tuple(r) for r in sink.result(spark).collect()) == want


def test_dates_outside_the_calendar_are_reported(spark):
    rows = spark.createDataFrame([(dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),), (None,)], "day date")
    found = dates_outside(dim_date(spark), {"events": (rows, "day")}).collect()
    assert [tuple(r) for r in found] == [("events", dt.date(2019, 12, 31), 1)]


def test_report_is_unchanged_by_a_second_load_and_top_ups_carry_keys(spark, odd_dir):
    src = _sources(spark, odd_dir)
    wh = Warehouse(spark, new_work_dir(spark, "wh_named"))
    early = dict(zip(("daily_activity", "sessions"), (src.daily_activity.where("activity_date < '2025-06-01'"), src.sessions.where("session_start < '2025-06-01'"))))
    dates = [dt.date(2025, 8, 31), dt.date(2025, 9, 1)]
    loads.fill_simplified(wh, dataclasses.replace(src, **early), dates)
    assert "named_tables.fact_session" in wh.ensure_tables("named_tables")
    loads.append_missing_facts(wh, {"daily_activity": src.daily_activity, "sessions": src.sessions,
                                    "notifications": src.notifications, "user_courses": src.user_courses})
    for table in loads.FACT_KEYS:
        assert wh.read_fact(table).where("date_id is null").isEmpty()
    wh.ensure_tables("named_tables")
    first = sorted(map(tuple, engagement_report(spark, "named_tables").collect()), key=repr)
    assert sum(xp for _, _, _, _, _, xp, *_ in first) == wh.read_fact("fact_daily_activity").agg(F.sum("xp_gained")).first()[0]
    loads.fill_simplified(wh, src, dates)
    wh.ensure_tables("named_tables")
    assert sorted(map(tuple, engagement_report(spark, "named_tables").collect()), key=repr) == first


def test_a_second_erasure_removes_nothing(spark, odd_dir):
    s, src = Sources(spark, odd_dir), _sources(spark, odd_dir)
    wh = Warehouse(spark, new_work_dir(spark, "wh_erased"))
    loads.gold_load(wh, src, RUN, only="fact_session")
    accounts = closed_accounts(s.users, s.users_next)
    tables = {"users": Owned(s.users), "fact_session": Owned(wh.read_fact("fact_session"), "session_id", s.sessions)}
    folders = [new_work_dir(spark, "erased") for _ in range(2)]
    first = {r["table_name"]: r for r in erase_accounts(tables, accounts, folders[0]).collect()}
    assert all(r["rows_erased"] > 0 for r in first.values())
    left = {"users": Owned(spark.read.parquet(f"{folders[0]}/users")),
            "fact_session": Owned(spark.read.parquet(f"{folders[0]}/fact_session"), "session_id", s.sessions)}
    for r in erase_accounts(left, accounts, folders[1]).collect():
        assert (r["rows_erased"], r["rows_before"]) == (0, first[r["table_name"]]["rows_after"])


def test_erasure_looks_up_the_owners_of_fact_rows_once(spark):
    sessions = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (3, 11), (4, None)], "session_id long, user_id long")
    fact, folder = sessions.select("session_id").distinct(), new_work_dir(spark, "erased")
    report = erase_accounts({"fact_session": Owned(fact, "session_id", sessions)}, spark.createDataFrame([(10,)], "user_id long"), folder)
    assert [tuple(r) for r in report.collect()] == [("fact_session", 4, 2, 2, 1)]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/_owned/fact_session").select("session_id", "user_id").collect())) == [(1, 10), (2, 10)]
