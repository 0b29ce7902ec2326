"""Label repair truth table, churn labels, streaks and dimension rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

from retention_lake.operators import activity as act
from retention_lake.plans import dimensions as dims

D = dt.date
USERS_SCHEMA = ("user_id long, signup_date date, age int, gender string, country string, device_type string, "
                "referral_source string, learning_motivation string, email_verified boolean, is_premium boolean")
LABELS_SCHEMA = ("user_id long, churn_flag boolean, churn_date date, last_active_date date, "
                 "churn_reason_category string, retention_days int, reactivation_attempts int")


def _user(uid, signup=D(2025, 1, 1), device="iOS", country="Atlantis"):
    return (uid, signup, 30, "Female", country, device, "Friend", "Travel", True, False)


def test_repair_truth_table(spark):
    users = spark.createDataFrame([_user(i) for i in range(1, 8)], USERS_SCHEMA)
    before = [
        (1, True, D(2025, 1, 31), D(2025, 1, 20), "x", 30, 0),
        (2, True, D(2025, 4, 1), D(2025, 3, 20), "x", 31, 0),
        (3, False, None, D(2024, 12, 25), None, 100, 0),
        (4, True, D(2025, 1, 21), D(2025, 1, 10), "x", 40, 0),
        (5, True, None, D(2025, 2, 1), "x", 50, 0),
        (6, None, D(2025, 4, 1), D(2025, 3, 20), "x", 50, 0),
        (7, True, D(2025, 4, 1), None, "x", None, 0),
        (99, True, D(2025, 4, 1), D(2020, 1, 1), "x", 5, 0),
    ]
    labels = spark.createDataFrame(before, LABELS_SCHEMA)
    got = {r.user_id: (r.churn_flag, r.churn_date, r.last_active_date, r.retention_days)
           for r in act.repair_churn_labels(labels, users).collect()}
    assert got[1] == (False, None, D(2025, 1, 20), 242)
    assert got[2] == (True, D(2025, 4, 1), D(2025, 3, 1), 90)
    assert got[3] == (False, None, D(2025, 1, 1), 242)
    assert got[4] == (True, D(2025, 1, 21), D(2024, 12, 21), 20)
    assert got[5] == (True, None, D(2025, 2, 1), None)
    assert got[6] == (None, D(2025, 4, 1), D(2025, 3, 1), 242)
    assert got[7] == (True, D(2025, 4, 1), None, 90)
    assert got[99] == (True, D(2025, 4, 1), D(2020, 1, 1), 5)


def _activity(spark, rows):
    return spark.createDataFrame(
        [(i, u, d, l, l * 10, 5.0, 0, False, None, False) for i, (u, d, l) in enumerate(rows)],
        "activity_id long, user_id long, activity_date date, lessons_completed int, xp_gained int, "
        "time_spent_minutes double, streak_days int, daily_goal_met boolean, leaderboard_rank int, premium_active boolean")


def test_streaks_break_on_idle_and_missing_days(spark):
    rows = [(1, D(2025, 1, 1), 2), (1, D(2025, 1, 2), 1), (1, D(2025, 1, 2), 0), (1, D(2025, 1, 3), 0),
            (1, D(2025, 1, 4), 3), (1, D(2025, 1, 6), 1), (None, D(2025, 1, 1), 5)]
    got = {r.activity_date: r.streak for r in act.activity_streaks(_activity(spark, rows)).collect()}
    assert got == {D(2025, 1, 1): 1, D(2025, 1, 2): 2, D(2025, 1, 3): 0, D(2025, 1, 4): 1, D(2025, 1, 6): 1}


def test_label_churn_rules(spark):
    users = spark.createDataFrame([_user(1, D(2025, 6, 1)), _user(2, D(2025, 1, 1)), _user(3, None)], USERS_SCHEMA)
    activity = _activity(spark, [(1, D(2025, 8, 1), 1), (2, D(2025, 7, 31), 0), (1, D(2025, 9, 5), 4)])
    got = {r.user_id: r for r in act.label_churn(users, activity).collect()}
    assert set(got) == {1, 2}
    assert got[1].churn_flag is False and got[1].retention_days == 91 and got[1].churn_date is None
    assert got[2].churn_flag is True and got[2].churn_date == D(2025, 2, 1) and got[2].retention_days == 31


def test_device_dimension_upper_cases_and_keeps_keys(spark):
    first = spark.createDataFrame([_user(1, device="iOS"), _user(2, device="ios"), _user(3, device="Web"),
                                   _user(4, device=None)], USERS_SCHEMA)
    second = spark.createDataFrame([_user(5, device=" Web"), _user(6, device="Android")], USERS_SCHEMA)
    d1 = dims.load_dim_device(None, first)
    assert sorted((r.device_sk, r.device_type) for r in d1.collect()) == [(1, "IOS"), (2, "WEB")]
    d2 = dims.load_dim_device(d1, second)
    assert sorted((r.device_sk, r.device_type) for r in d2.collect()) == [
        (1, "IOS"), (2, "WEB"), (3, " WEB"), (4, "ANDROID")]


def test_scd2_history(spark):
    run1 = spark.createDataFrame([_user(1), _user(2), _user(3)], USERS_SCHEMA)
    run2 = spark.createDataFrame([_user(1), _user(2, country="Elsewhere"), _user(4)], USERS_SCHEMA)
    t1, t2 = dt.datetime(2025, 8, 31), dt.datetime(2025, 9, 1)
    d1 = dims.scd2_merge(None, dims.prepare_user_source(run1).accepted, t1)
    d1 = spark.createDataFrame(d1.collect(), d1.schema)
    d2 = dims.scd2_merge(d1, dims.prepare_user_source(run2).accepted, t2)
    rows = d2.collect()
    assert len(rows) == 5 and sum(r.is_current for r in rows) == 4
    closed = [r for r in rows if not r.is_current]
    assert [(r.user_id, r.effective_to) for r in closed] == [(2, t2)]
    assert sorted(r.user_sk for r in rows) == [1, 2, 3, 4, 5]
    assert {r.user_id: r.user_sk for r in rows if r.is_current and r.effective_from == t2} == {2: 4, 4: 5}
    again = dims.scd2_merge(spark.createDataFrame(rows, d2.schema), dims.prepare_user_source(run2).accepted, t2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_conflicting_user_rows_are_rejected(spark):
    rows = spark.createDataFrame([_user(1), _user(1), _user(2), _user(2, device="Web")], USERS_SCHEMA)
    source = dims.prepare_user_source(rows)
    assert [r.user_id for r in source.accepted.collect()] == [1]
    assert [r.user_id for r in source.rejected.collect()] == [2]


def test_hashed_users_are_overwritten_in_place(spark):
    run1 = spark.createDataFrame([_user(1), _user(2), _user(3, signup=None)], USERS_SCHEMA)
    run2 = spark.createDataFrame([_user(2, country="Elsewhere"), _user(3, signup=None), _user(4)], USERS_SCHEMA)
    first = dims.scd1_hashed_merge(None, dims.prepare_user_source(run1).accepted, D(2025, 8, 31), seed="first")
    first = spark.createDataFrame(first.collect(), first.schema)
    then = {r.user_id: r for r in first.collect()}
    now = {r.user_id: r for r in dims.scd1_hashed_merge(
        first, dims.prepare_user_source(run2).accepted, D(2025, 9, 1), seed="second").collect()}
    assert {u: r.user_sk for u, r in now.items()} == {1: 1, 2: 2, 3: 3, 4: 4}
    assert now[1] == then[1]  # absent from the second extract
    assert (then[2].country, now[2].country) == ("Atlantis", "Elsewhere") and now[2].record_hash != then[2].record_hash
    assert now[3] == then[3] and D(2024, 1, 1) <= now[3].signup_date < D(2025, 8, 31)  # unchanged, so not imputed anew
    assert now[4].signup_date == D(2025, 1, 1)
