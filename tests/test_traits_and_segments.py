"""Published copies, dashboard laws, segments, mended sessions, reminder effects and warehouse catch-ups."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention_lake import jobs
from retention_lake.operators.engagement import course_learning_time, mended_sessions
from retention_lake.operators.lifecycle import streak_reminder_effect
from retention_lake.operators.segments import FEATURES, Segments, fit_segments, learning_habits
from retention_lake.operators.traits import anonymised_users, rarest_traits
from retention_lake.plans import loads
from retention_lake.plans.store import Warehouse
from retention_lake.session import new_work_dir
from retention_lake.sources.tables import Sources


def test_published_traits_are_shared_and_ids_are_gone(spark, sf001):
    published = jobs.anonymised_users(spark, sf001)
    assert rarest_traits(published) >= 10 and "user_id" not in published.columns
    assert rarest_traits(published.limit(0)) is None


def test_rare_traits_are_hidden_in_turn(spark):
    people = [("A", 25, "f")] * 10 + [("B", 25, "f")] * 4 + [("C", 25, "f")] * 6 + [("D", 70, "m")] * 3
    users = spark.createDataFrame([(i, *p) for i, p in enumerate(people)], "user_id long, country string, age int, gender string")
    labels = spark.createDataFrame([(0, True, 59), (22, True, 1)], "user_id long, churn_flag boolean, retention_days int")
    rows = [tuple(r) for r in anonymised_users(users.union(users), labels).collect()]
    assert sorted(r[:3] for r in rows if r[0]) == [("A", 20, "f")] * 10
    assert [r[:3] for r in rows if not r[0]] == [(None, 20, "f")] * 10
    assert [r[3:] for r in rows if r[3]] == [(True, 1)]


def test_dashboard_sets_sum_to_the_whole(spark, odd_dir):
    figures = ("active_users", "retained_users", "active_days", "lessons")
    sums = jobs.retention_dashboard(spark, odd_dir).groupBy("month", "filters").agg(*[F.sum(c).alias(c) for c in figures]).collect()
    whole = {r["month"]: tuple(r)[2:] for r in sums if r["filters"] == 0}
    assert len(sums) == 16 * len(whole) and all(tuple(r)[2:] == whole[r["month"]] for r in sums)


def _cost(points, means):
    return ((points[:, None, :] - np.array(means)[None]) ** 2).sum(2).min(1).sum()


def test_segments_are_close_to_the_best_split(spark, sf001):
    habits = learning_habits(Sources(spark, sf001).daily_activity).checkpoint()
    found = fit_segments(habits)
    points = np.array([tuple(r) for r in habits.select(*found.features()).collect()])
    assert points.mean(0) == pytest.approx(0, abs=1e-9) and points.std(0) == pytest.approx(1)
    random, best = np.random.default_rng(0), np.inf
    for _ in range(300):  # plain k-means from many random starts
        means = points[random.choice(len(points), 4, replace=False)]
        for _ in range(40):
            nearest = ((points[:, None, :] - means[None]) ** 2).sum(2).argmin(1)
            means = np.array([points[nearest == i].mean(0) if (nearest == i).any() else means[i] for i in range(4)])
        best = min(best, _cost(points, means))
    assert _cost(points, found.means) <= 1.05 * best
    days = [r[1] for r in found.assign(habits).groupBy("segment").agg(F.avg("days_since_active")).orderBy("segment").collect()]
    assert len(days) == 4 and days == sorted(days)
    folder = new_work_dir(spark, "segments")
    found.save(spark, folder)
    assert Segments.load(spark, folder) == found


def test_few_or_no_habits_make_few_segments(spark):
    schema = "user_id long, active_share double, days_since_active int, days_since_first int"
    few = spark.createDataFrame([(i, 0.5, 3 + i % 2, 9) for i in range(8)], schema)
    rows = fit_segments(few).assign(few).collect()
    assert {(r["user_id"] % 2, r["segment"]) for r in rows} == {(0, 1), (1, 2)}
    none = few.limit(0)
    assert fit_segments(none).assign(none).count() == 0 and len(fit_segments(none).scaling) == len(FEATURES)


def test_sessions_with_wrong_links_go_to_the_first_enrolment(spark):
    at = lambda minute: dt.datetime(2025, 8, 1, 9, minute)
    enrolled = spark.createDataFrame([(10, 1, 100), (11, 1, 101), (12, 2, 999), (13, None, 100)], "user_course_id long, user_id long, course_id long").withColumn(
        "start_date", F.lit(dt.date(2025, 1, 1)))
    rows = [(1, 1, 11, at(0), at(10)), (1, 1, 11, at(0), at(10)), (2, 1, 12, at(0), at(5)), (3, 1, None, at(5), at(0)), (4, 2, 12, at(0), at(1)),
            (5, 3, 10, at(0), at(2)), (6, None, 13, at(0), None)]
    sessions = spark.createDataFrame(rows, "session_id long, user_id long, user_course_id long, session_start timestamp_ntz, session_end timestamp_ntz")
    courses = spark.createDataFrame([(100,), (101,), (102,)], "course_id long")
    got = {r[0]: tuple(r)[1:] for r in course_learning_time(mended_sessions(sessions, enrolled), courses).collect()}
    assert got == {100: (2, 2, 1, 5.0), 101: (1, 0, 1, 10.0), 102: (0, 0, 0, 0.0), None: (3, 0, 2, 3.0)}


def test_reminder_effect_by_hand(spark):
    day = lambda n: dt.date(2025, 8, n)
    active = [(1, 1), (1, 2), (1, 4), (2, 1), (3, 31)]
    activity = spark.createDataFrame([(i, u, day(d), 1) for i, (u, d) in enumerate(active)], "activity_id long, user_id long, activity_date date, lessons_completed int")
    sent = spark.createDataFrame([(1, dt.datetime(2025, 8, 2, 9), " STREAK reminder"), (1, dt.datetime(2025, 8, 3, 9), "Daily Goal")],
                                 "user_id long, sent_date timestamp_ntz, notification_type string")
    got = {r[0]: tuple(r)[1:] for r in streak_reminder_effect(activity, sent).collect()}
    assert got == {1: (1, 1, 2, 0, 1.0), 2: (0, 0, 1, 0, None), 0: (1, 1, 3, 0, 1.0)}
    assert [tuple(r) for r in streak_reminder_effect(activity.limit(0), sent).collect()] == [(0, 0, 0, 0, 0, None)]


def test_catch_up_adds_later_rows_once(spark, odd_dir):
    s = Sources(spark, odd_dir)
    wh = Warehouse(spark, new_work_dir(spark, "stopped"))
    src = loads.Sources(s.languages, s.courses, [loads.UserExtract(s.users, loads.AS_OF)], s.user_courses, s.daily_activity, s.sessions, s.notifications, s.churn_labels)
    loads.refresh_simplified_dimensions(wh, src, [loads.AS_OF.date()])
    tables = {"daily_activity": s.daily_activity, "sessions": s.sessions, "notifications": s.notifications}
    early = {t: df.where(F.col(event) < F.lit(dt.date(2025, 6, 1))) for (t, df), event in zip(tables.items(), ("activity_date", "session_start", "sent_date"))}
    runs = [loads.catch_up(wh, {**given, "user_courses": s.user_courses}).collect() for given in (early, tables, tables)]
    assert {r["month"] < dt.date(2025, 6, 1) for r in runs[0]} == {True} and {r["month"] < dt.date(2025, 6, 1) for r in runs[1]} == {False}
    assert runs[2] == []
    added = {t: sum(r["rows_added"] for r in itertools.chain(*runs) if r["table_name"] == t) for t in loads.FACT_KEYS}
    assert added == {t: loads.missing_rows(tables[source], None, keys).count() for t, (source, keys, _) in loads.FACT_KEYS.items()}
