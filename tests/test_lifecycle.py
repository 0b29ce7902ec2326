"""Survival, growth accounting, reminders and churn forecasts on hand-worked cases, and what later rows may change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retention_lake.functions.columns import clamp
from retention_lake.operators.lifecycle import notification_return_rate, retention_survival, streak_reminder_plan, user_lifecycle_monthly
from retention_lake.operators.snapshots import churn_forecast, churn_snapshots
from retention_lake.sources.tables import Sources

ACTIVITY = "activity_id long, user_id long, activity_date date, lessons_completed int"
SENT = "notification_id long, user_id long, sent_date timestamp_ntz, notification_type string, opened boolean, channel string"


def _activity(spark, days):
    rows = [(i, u, dt.date.fromisoformat(d), n) for i, (u, d, n) in enumerate(days)]
    return spark.createDataFrame(rows, ACTIVITY)


def test_survival_by_hand(spark):
    users = spark.createDataFrame([(i, i != 7 or None) for i in range(1, 7)] + [(7, None), (7, None), (8, False)], "user_id long, is_premium boolean")
    labels = spark.createDataFrame([(1, True, 10), (2, False, 10), (3, True, 20), (4, True, 20), (5, False, 30), (6, None, 5), (7, True, 1), (8, True, -1)],
                                   "user_id long, churn_flag boolean, retention_days int")
    rows = [tuple(r) for r in retention_survival(users, labels).orderBy("day").collect()]
    assert [r[:4] for r in rows] == [(True, 10, 5, 1), (True, 20, 3, 2)]
    assert [r[4] for r in rows] == pytest.approx([4 / 5, 4 / 5 / 3])
    assert rows[1][5] == pytest.approx(4 / 15 * (1 / 20 + 2 / 3) ** 0.5)


def test_months_add_up(spark, odd_dir):
    rows = user_lifecycle_monthly(Sources(spark, odd_dir).daily_activity).orderBy("month").collect()
    for before, r in zip([None, *rows], rows):
        assert r["active_users"] == r["new_users"] + r["retained_users"] + r["returned_users"]
        assert (before["active_users"] if before else 0) == r["retained_users"] + r["lost_users"]
    few = _activity(spark, [(1, "2025-01-05", 1), (1, "2025-04-01", 2), (2, "2025-09-01", 1), (None, "2025-01-01", 1), (3, "2025-01-01", 0)])
    got = [tuple(r)[1:] for r in user_lifecycle_monthly(few, "2025-05-31").orderBy("month").collect()]
    assert got == [(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0), (0, 0, 0, 0, 1)]


def test_reminders_by_hand(spark):
    days = [(1, "2025-08-30", 1), (1, "2025-08-29", 1), (1, "2025-08-27", 1), (2, "2025-08-30", 1), (2, "2025-08-31", 1), (3, "2025-08-30", 1),
            (4, "2025-08-29", 1), (4, "2025-08-31", 1), (5, "2025-08-30", 2), (6, "2025-08-30", 2)]
    at = lambda day, hour=9: dt.datetime(2025, 8, day, hour)
    sent = [(1, 1, at(1), "Daily Goal", True, "Push"), (2, 1, at(2), "Daily Goal", True, "Email"), (3, 3, at(31), " streak REMINDER ", False, "Push"),
            (4, 5, at(3), "Daily Goal", False, "Push"), (5, 9, at(3), None, True, "In-App"), (6, 9, at(4), None, True, "In-App"), (7, 5, at(5), None, True, None),
            (8, 6, at(31), "Daily Goal", True, "Push"), (9, 6, dt.datetime(2025, 9, 1), "Streak Reminder", True, "Email")]
    plan = streak_reminder_plan(_activity(spark, days), spark.createDataFrame(sent, SENT))
    assert {tuple(r) for r in plan.collect()} == {(1, 2, "Email"), (5, 1, "In-App"), (6, 1, "Push")}


def test_next_session_may_be_days_later_or_at_once(spark):
    at = lambda day, hour: dt.datetime(2025, 8, day, hour)
    sent = [(1, 1, at(1, 9), "a", True, "Push"), (2, 1, at(1, 12), "a", True, "Push"), (3, 1, at(9, 1), "a", False, "Push"), (4, None, at(1, 9), "a", None, "Push")]
    sessions = spark.createDataFrame([(1, 1, at(1, 12)), (2, 1, at(4, 12)), (2, 1, at(4, 12)), (3, 1, at(1, 8))], "session_id long, user_id long, session_start timestamp_ntz")
    got = {(r[0], r[1]): tuple(r)[2:] for r in notification_return_rate(spark.createDataFrame(sent, SENT), sessions.where("session_id != 1")).collect()}
    assert got["opened", "true"] == (2, 0, 0.0, (75 + 72) / 2 * 60)
    assert got["opened", "false"] == (1, 0, 0.0, None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in notification_return_rate(spark.createDataFrame(sent, SENT), sessions).collect()}
    assert got["channel", "Push"] == (4, 2, 0.5, 90.0)


def test_later_rows_change_only_the_outcome(spark, sf001):
    s, cut = Sources(spark, sf001), "2025-05-31"
    full = churn_snapshots(s.users, s.daily_activity, s.sessions, s.notifications).checkpoint()
    early = churn_snapshots(s.users, s.daily_activity.where(f"activity_date <= '{cut}'"), s.sessions.where(F.to_date("session_start") <= cut),
                            s.notifications.where(F.to_date("sent_date") <= cut)).checkpoint()
    known = lambda df: {tuple(r) for r in df.where(f"snapshot_date <= '{cut}'").drop("churned_next").collect()}
    assert known(full) == known(early)
    scores = [{(r[0], r[1]): r[2] for r in churn_forecast(x).scores.where(f"snapshot_date <= '{cut}'").collect()} for x in (full, early)]
    assert scores[0] == pytest.approx(scores[1]) and scores[0]
    assert churn_forecast(full).quality.where("snapshot_date is null").first()[1] >= 0.68


def test_bounded_values_round_halves_to_even(spark):
    df = spark.createDataFrame([(17.6,), (20.5,), (21.5,), (None,), (130.0,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 18.0, 100.0, digits=0)).collect()] == [18.0, 20.0, 22.0, None, 100.0]
