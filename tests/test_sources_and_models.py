"""Ingest defaults and skipping, imputation, quarantine completeness, approximations and the model."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retention_lake import jobs
from retention_lake.operators import model, quality
from retention_lake.session import new_work_dir
from retention_lake.sources.ingest import ingest_sources
from retention_lake.sources.schemas import PROFILED_TABLES
from retention_lake.sources.tables import Sources


def test_ingest_fills_absent_columns_and_skips_loaded_targets(spark):
    root = new_work_dir(spark, "ingest_test")
    # Made-up extract without two declared columns; one present value is NULL.
    spark.createDataFrame([(1, 7, dt.date(2025, 1, 2), None, 10)],
                          "activity_id long, user_id long, activity_date date, lessons_completed int, "
                          "xp_gained int").write.parquet(f"{root}/raw/daily_activity.parquet")
    first = ingest_sources(spark, {"daily_activity": f"{root}/raw/daily_activity.parquet"}, f"{root}/out").first()
    assert (first.rows_read, first.rows_written, first.skipped) == (1, 1, False)
    row = spark.read.parquet(f"{root}/out/daily_activity").first()
    assert row.lessons_completed is None and row.daily_goal_met is False and row.streak_days == 0
    assert row.time_spent_minutes == 0.0 and row.leaderboard_rank is None
    second = ingest_sources(spark, {"daily_activity": f"{root}/raw/daily_activity.parquet"}, f"{root}/out").first()
    assert (second.rows_written, second.skipped) == (0, True)


def test_impute_signup_date_uses_one_date_in_range(spark):
    # Made-up users: two without a signup date.
    users = spark.createDataFrame(
        [(1, None, 30), (2, dt.date(2024, 5, 1), 40), (3, None, 50)], "user_id long, signup_date date, age int")
    out = quality.impute_signup_date(users, dt.date(2025, 8, 31))
    filled = out.where("imputed").select("signup_date").distinct().collect()
    assert len(filled) == 1 and dt.date(2024, 1, 1) <= filled[0][0] < dt.date(2025, 8, 31)
    assert out.where("imputed").count() == 2
    assert out.count() == users.count()
    assert out.where("NOT imputed").join(users, ["user_id", "signup_date"], "left_anti").count() == 0


def test_quarantine_partitions_every_row(spark, odd_dir):
    s = Sources(spark, odd_dir)
    tables = {t: s[t] for t in jobs.QUALITY_TABLES}
    flagged = quality.flag_rule_breaks(tables)
    for t, df in flagged.items():
        accepted, quarantined = quality.split_accepted(df)
        assert accepted.count() + quarantined.count() == tables[t].count()
    reasons = quality.quarantine_reasons(flagged)
    assert reasons.where("rule = 'orphan'").count() > 0


def test_approx_daily_active_users_within_tolerance(spark, sf001):
    a = Sources(spark, sf001).daily_activity
    approx = {r.activity_date: r.active_users for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {r.activity_date: r.n for r in a.where("user_id IS NOT NULL AND lessons_completed > 0")
             .groupBy("activity_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf001):
    got = jobs.approx_session_length_quantiles(spark, sf001).collect()
    m = jobs.session_metrics(spark, sf001).join(
        Sources(spark, sf001).sessions.select("session_id", "skill_practiced").distinct(), "session_id")
    for r in got:
        vals = sorted(x[0] for x in m.where(F.col("skill_practiced") == r.skill_practiced)
                      .where("session_minutes IS NOT NULL").select("session_minutes").collect())
        rank = sum(1 for v in vals if v <= r.value)
        assert abs(rank - r.quantile * len(vals)) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_model_holdout_auc(spark, data_root, scale):
    folder, root = str(data_root / scale), new_work_dir(spark, "model_test")
    trained = model.train_churn_model(jobs.user_features(spark, folder), Sources(spark, folder).churn_labels, root)
    assert spark.read.parquet(f"{root}/quality").first().holdout_auc == trained.holdout_auc >= 0.85
    assert trained.scores.where("churn_score < 0 OR churn_score > 1").count() == 0


def test_fairness_covers_only_users_the_model_has_not_seen(spark, sf001):
    s = Sources(spark, sf001)
    unseen = s.churn_labels.where("churn_flag IS NOT NULL").where(model.is_holdout()).join(
        s.users.where("is_premium IS NOT NULL").select("user_id").distinct(), "user_id", "left_semi").count()
    groups = jobs.churn_model_fairness(spark, sf001).where("dimension = 'is_premium'").collect()
    assert sum(r.users for r in groups) == unseen


def test_null_profile_matches_the_files(spark, odd_dir):
    got = {(r.table_name, r.column_name): (r.null_count, r.non_null_count) for r in jobs.null_profile(spark, odd_dir).collect()}
    want = {}
    for name in PROFILED_TABLES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        want |= {(name, c): (table[c].null_count, len(table) - table[c].null_count) for c in table.column_names}
    assert got == want


def test_retention_analysis_agrees_with_the_single_tests(spark, odd_dir):
    row = jobs.notification_retention_analysis(spark, odd_dir).first()
    t, u = (job(spark, odd_dir).first() for job in (jobs.welch_t_retention_by_exposure, jobs.mann_whitney_retention_by_exposure))
    assert (row.n_high, row.n_low, row.t_statistic, row.t_p_value) == (t.n_high, t.n_low, pytest.approx(t.t_statistic), pytest.approx(t.p_value))
    assert (row.u_statistic, row.u_p_value) == (u.u_statistic, pytest.approx(u.p_value))
    assert row.median == jobs.exposure_median_split(spark, odd_dir).first().median


def test_quarantine_job_names_every_broken_rule(spark, odd_dir):
    s = Sources(spark, odd_dir)
    got = {(r.table_name, r.column_name, r.rule): r["count"] for r in
           jobs.quarantine_bad_rows(spark, odd_dir).groupBy("table_name", "column_name", "rule").count().collect()}
    missing = s.users.where("signup_date IS NULL").select("user_id").distinct().count()
    assert got.get(("users", "signup_date", "not_null"), 0) == missing > 0
    assert sum(got.values()) == quality.quarantine_reasons(quality.flag_rule_breaks({t: s[t] for t in jobs.QUALITY_TABLES})).count()
