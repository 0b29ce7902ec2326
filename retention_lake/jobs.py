"""Runnable jobs: each takes a session and a folder of source extracts and returns a DataFrame.

These compose the operators and plans into the analyses and loads a data
team runs.  Jobs that write tables (warehouse loads, repaired labels,
quarantine, samples, models) write under a fresh folder of the cluster's
checkpoint area (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators import activity as act
from .operators import churn, distributions as dist, engagement as eng, features as feat
from .operators import hypothesis as hyp, lifecycle, model, quality, segments, snapshots, traits
from .plans import dimensions as dims
from .plans import erasure, facts, loads, reports
from .plans.store import Warehouse
from .session import new_work_dir, work_root
from .sources.ingest import ingest_sources
from .sources.schemas import PROFILED_TABLES, SOURCE_TABLES
from .sources.tables import Sources

AS_OF = "2025-08-31"
RUN_1 = dt.datetime(2025, 8, 31)
RUN_2 = dt.datetime(2025, 9, 1)
QUALITY_TABLES = ("languages", "courses", "users", "user_courses", "daily_activity", "sessions",
                  "notifications", "churn_labels")


def _src(spark: SparkSession, sf_dir: str) -> Sources:
    return Sources(spark, sf_dir)


# --- activity and churn labels -------------------------------------------------------------

def activity_retention(spark, sf_dir):
    s = _src(spark, sf_dir)
    return act.activity_retention(s.users, s.daily_activity)


def label_churn(spark, sf_dir):
    s = _src(spark, sf_dir)
    return act.label_churn(s.users, s.daily_activity, AS_OF, 30)


def repair_churn_labels(spark, sf_dir):
    """Repair the stored labels and write the repaired label table."""
    s = _src(spark, sf_dir)
    out = new_work_dir(spark, "repaired_churn_labels")
    act.repair_churn_labels(s.churn_labels, s.users, AS_OF).write.parquet(out)
    return spark.read.parquet(out)


def activity_streaks(spark, sf_dir):
    return act.activity_streaks(_src(spark, sf_dir).daily_activity)


def densify_daily_activity(spark, sf_dir):
    s = _src(spark, sf_dir)
    return act.densify_daily(s.users, s.daily_activity, AS_OF)


def first_enrolment(spark, sf_dir):
    return act.first_enrolment(_src(spark, sf_dir).user_courses)


def cohort_retention(spark, sf_dir):
    s = _src(spark, sf_dir)
    return act.cohort_retention(s.users, s.daily_activity, AS_OF, (1, 7, 30))


def user_lifecycle_monthly(spark, sf_dir):
    return lifecycle.user_lifecycle_monthly(_src(spark, sf_dir).daily_activity, AS_OF)


def streak_reminder_plan(spark, sf_dir):
    s = _src(spark, sf_dir)
    return lifecycle.streak_reminder_plan(s.daily_activity, s.notifications, AS_OF)


def streak_reminder_effect(spark, sf_dir):
    s = _src(spark, sf_dir)
    return lifecycle.streak_reminder_effect(s.daily_activity, s.notifications, AS_OF)


def retention_dashboard(spark, sf_dir):
    """Write the dashboard's figures, sorted for lookups, and return them."""
    s = _src(spark, sf_dir)
    out = new_work_dir(spark, "retention_dashboard")
    keys = ("filters", "month", *traits.DASHBOARD_FILTERS)
    traits.retention_dashboard(s.users, s.daily_activity, AS_OF).repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(out)
    return spark.read.parquet(out)


def user_segments(spark, sf_dir):
    """Segment users by their habits; save the segments beside them, so that new users can be assigned."""
    root = new_work_dir(spark, "user_segments")
    segments.learning_habits(_src(spark, sf_dir).daily_activity, AS_OF).write.parquet(f"{root}/habits")
    habits = spark.read.parquet(f"{root}/habits")
    found = segments.fit_segments(habits)
    found.save(spark, f"{root}/segments")
    return found.assign(habits).select("user_id", "segment", "active_share", "days_since_active", "days_since_first")


def notification_return_rate(spark, sf_dir):
    work_root(spark)
    s = _src(spark, sf_dir)
    return lifecycle.notification_return_rate(s.notifications, s.sessions)


# --- churn analytics -------------------------------------------------------------------------

def _demographics(spark, sf_dir):
    s = _src(spark, sf_dir)
    return churn.churn_demographics(s.users, s.churn_labels)


def churn_distribution(spark, sf_dir):
    return churn.churn_distribution(_src(spark, sf_dir).churn_labels)


def churn_demographics(spark, sf_dir):
    return _demographics(spark, sf_dir)


def churn_rate_by_segment(spark, sf_dir):
    return churn.churn_rate_by_segment(_demographics(spark, sf_dir))


def churn_rate_interval(spark, sf_dir):
    return churn.churn_rate_interval(_demographics(spark, sf_dir))


def churn_rate_bootstrap_interval(spark, sf_dir):
    return churn.churn_rate_bootstrap_interval(_demographics(spark, sf_dir))


def top_churn_countries(spark, sf_dir):
    return churn.top_churn_countries(_demographics(spark, sf_dir), 15)


def rows_in_top_countries(spark, sf_dir):
    return churn.rows_in_top_countries(_demographics(spark, sf_dir), 15)


def premium_retention_lift(spark, sf_dir):
    s = _src(spark, sf_dir)
    return churn.premium_retention_lift(s.users, s.churn_labels)


def retention_survival(spark, sf_dir):
    s = _src(spark, sf_dir)
    return lifecycle.retention_survival(s.users, s.churn_labels)


def gender_churn_contingency(spark, sf_dir):
    return churn.gender_churn_contingency(_demographics(spark, sf_dir))


# --- engagement --------------------------------------------------------------------------------

def notifications_per_user(spark, sf_dir):
    return eng.notifications_per_user(_src(spark, sf_dir).notifications)


def notification_exposure(spark, sf_dir):
    s = _src(spark, sf_dir)
    return eng.notification_exposure(s.users, s.churn_labels, s.notifications)


def open_rate_by(spark, sf_dir):
    return eng.open_rate_by(_src(spark, sf_dir).notifications)


def click_through_by(spark, sf_dir):
    return eng.click_through_by(_src(spark, sf_dir).notifications)


def skill_session_counts(spark, sf_dir):
    return eng.skill_session_counts(_src(spark, sf_dir).sessions)


def session_metrics(spark, sf_dir):
    return eng.session_metrics(_src(spark, sf_dir).sessions)


def daily_engagement_summary(spark, sf_dir):
    s = _src(spark, sf_dir)
    return eng.daily_engagement_summary(s.daily_activity, s.sessions, s.notifications)


def course_enrolment_summary(spark, sf_dir):
    s = _src(spark, sf_dir)
    return eng.course_enrolment_summary(s.user_courses, s.courses, s.languages)


def course_learning_time(spark, sf_dir):
    """Write the sessions with their mended enrolments, and sum them per course."""
    s = _src(spark, sf_dir)
    out = new_work_dir(spark, "mended_sessions")
    eng.mended_sessions(s.sessions, s.user_courses).write.parquet(out)
    return eng.course_learning_time(spark.read.parquet(out), s.courses)


def notification_churn_corr(spark, sf_dir):
    return feat.notification_churn_corr(notification_exposure(spark, sf_dir))


# --- distributions -----------------------------------------------------------------------------

def positive_xp_histogram(spark, sf_dir):
    a = _src(spark, sf_dir).daily_activity
    return dist.histogram(a.where(F.col("xp_gained") > 0), "xp_gained", 50)


def session_length_histogram(spark, sf_dir):
    return dist.histogram(session_metrics(spark, sf_dir), "session_minutes", 50)


def accuracy_histogram(spark, sf_dir):
    sessions = act.distinct_rows(_src(spark, sf_dir).sessions, "session_id", "accuracy_percentage")
    return dist.histogram(sessions, "accuracy_percentage", 50)


def notification_count_histogram(spark, sf_dir):
    return dist.histogram(notifications_per_user(spark, sf_dir), "notifications", 100)


def xp_density_curve(spark, sf_dir):
    a = _src(spark, sf_dir).daily_activity
    return dist.gaussian_kde(a.where(F.col("xp_gained") > 0), "xp_gained", 200)


def session_length_density(spark, sf_dir):
    return dist.gaussian_kde(session_metrics(spark, sf_dir), "session_minutes", 200)


def lessons_box_stats(spark, sf_dir):
    s = _src(spark, sf_dir)
    rows = s.daily_activity.select("user_id", "lessons_completed").join(
        s.churn_labels.select("user_id", "churn_flag"), "user_id")
    return dist.box_stats(rows, "lessons_completed", "churn_flag")


def _profiled(spark, sf_dir):
    s = _src(spark, sf_dir)
    return {t: s[t] for t in PROFILED_TABLES}


def describe_numeric(spark, sf_dir):
    return dist.describe_numeric(_profiled(spark, sf_dir))


def describe_categorical(spark, sf_dir):
    return dist.describe_categorical(_profiled(spark, sf_dir))


def null_profile(spark, sf_dir):
    return dist.null_profile(_profiled(spark, sf_dir))


# --- hypothesis tests --------------------------------------------------------------------------

def chi_square_gender_churn(spark, sf_dir):
    return hyp.chi_square_test(gender_churn_contingency(spark, sf_dir), "gender", ["retained", "churned"])


def anova_churn_by_motivation(spark, sf_dir):
    pairs = churn.segment_pairs(_demographics(spark, sf_dir), ["learning_motivation"])
    return hyp.anova_oneway(pairs.withColumn("y", F.col("churn_flag").cast("int")), "y", "value")


def exposure_median_split(spark, sf_dir):
    exposure = notification_exposure(spark, sf_dir)
    median = dist.exact_median(exposure, "notifications")
    return hyp.median_split(exposure, "notifications", median).select(
        "user_id", "notifications", "median", "exposure_group")


def _split_exposure(spark, sf_dir):
    exposure = notification_exposure(spark, sf_dir)
    median = dist.exact_median(exposure, "notifications")
    return hyp.median_split(exposure, "notifications", median)


def welch_t_retention_by_exposure(spark, sf_dir):
    t = hyp.welch_t_test(_split_exposure(spark, sf_dir), "retention_days", "exposure_group", "high", "low")
    return t.select(F.col("n1").alias("n_high"), F.col("n2").alias("n_low"), "t_statistic", "df", "p_value")


def mann_whitney_retention_by_exposure(spark, sf_dir):
    u = hyp.mann_whitney_u(_split_exposure(spark, sf_dir), "retention_days", "exposure_group", "high", "low")
    return u.select(F.col("n1").alias("n_high"), F.col("n2").alias("n_low"), "u_statistic", "p_value")


def notification_retention_analysis(spark, sf_dir):
    """Exposure, median split, Welch's t and Mann-Whitney U; exposure is written once, since each of them reads it."""
    folder = new_work_dir(spark, "exposure")
    notification_exposure(spark, sf_dir).write.parquet(folder)
    exposure = spark.read.parquet(folder)
    median = dist.exact_median(exposure, "notifications")
    split = hyp.median_split(exposure, "notifications", median)
    t = hyp.welch_t_test(split, "retention_days", "exposure_group", "high", "low")
    u = hyp.mann_whitney_u(split, "retention_days", "exposure_group", "high", "low")
    t_row = t.select(F.struct("n1", "n2", "t_statistic", "p_value")).scalar()
    u_row = u.select(F.struct("u_statistic", "p_value")).scalar()
    return median.select(
        "median", t_row["n1"].alias("n_high"), t_row["n2"].alias("n_low"),
        t_row["t_statistic"].alias("t_statistic"), t_row["p_value"].alias("t_p_value"),
        u_row["u_statistic"].alias("u_statistic"), u_row["p_value"].alias("u_p_value"))


# --- features, samples, approximations, model ----------------------------------------------

def user_features(spark, sf_dir):
    s = _src(spark, sf_dir)
    return feat.user_features(s.users, s.daily_activity, s.sessions, s.notifications, AS_OF)


def sample_users(spark, sf_dir):
    """Sample 1,000 users, write the three large tables filtered to them, return the row counts."""
    s = _src(spark, sf_dir)
    counts, filtered = feat.sample_users(s.users, s.daily_activity, s.sessions, s.notifications, 1000)
    root = new_work_dir(spark, "user_sample")
    for name, df in filtered.items():
        df.write.parquet(f"{root}/{name}")
    counts.write.parquet(f"{root}/sample_counts")
    return spark.read.parquet(f"{root}/sample_counts")


def approx_daily_active_users(spark, sf_dir):
    return feat.approx_daily_active_users(_src(spark, sf_dir).daily_activity)


def approx_session_length_quantiles(spark, sf_dir):
    s = _src(spark, sf_dir)
    metrics = act.distinct_rows(s.sessions, "session_id", "skill_practiced", "session_start", "session_end").select(
        "skill_practiced", eng.session_minutes().alias("session_minutes"))
    return feat.approx_quantiles_by(metrics, "session_minutes", "skill_practiced")


def _trained_churn_model(spark, sf_dir) -> model.ChurnModel:
    """Write the features once, since fitting, testing and scoring each read them, then train."""
    root = new_work_dir(spark, "churn_model")
    user_features(spark, sf_dir).write.parquet(f"{root}/features")
    return model.train_churn_model(spark.read.parquet(f"{root}/features"), _src(spark, sf_dir).churn_labels, root)


def churn_risk_model(spark, sf_dir):
    """Train the churn classifier, save it with its holdout AUC, and return every user's churn score."""
    return _trained_churn_model(spark, sf_dir).scores


def churn_snapshots(spark, sf_dir):
    """Write the training set for churn forecasts and return it."""
    s = _src(spark, sf_dir)
    out = new_work_dir(spark, "churn_snapshots")
    snapshots.churn_snapshots(s.users, s.daily_activity, s.sessions, s.notifications).write.parquet(out)
    return spark.read.parquet(out)


def churn_early_warning(spark, sf_dir):
    """Forecast churn a month ahead; save the model and its quality per month beside the scores."""
    forecast = snapshots.churn_forecast(churn_snapshots(spark, sf_dir))
    root = new_work_dir(spark, "churn_forecast")
    forecast.model.save(f"{root}/model")
    forecast.quality.write.parquet(f"{root}/quality")
    forecast.scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def churn_model_fairness(spark, sf_dir):
    """Errors of the churn classifier per user group, over users that it wasn't trained on."""
    s = _src(spark, sf_dir)
    unseen = _trained_churn_model(spark, sf_dir).scores.where(model.is_holdout())
    return model.churn_model_fairness(unseen, s.churn_labels, s.users)


def notification_uplift(spark, sf_dir):
    s = _src(spark, sf_dir)
    return model.notification_uplift(user_features(spark, sf_dir), s.churn_labels, s.users)


# --- data quality ------------------------------------------------------------------------------

def table_row_counts(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.table_row_counts({t: s[t] for t in SOURCE_TABLES})


def constraint_violations(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.constraint_violations({t: s[t] for t in QUALITY_TABLES})


def duplicate_keys(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.duplicate_keys({t: s[t] for t in SOURCE_TABLES})


def orphan_rows(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.orphan_rows({t: s[t] for t in QUALITY_TABLES})


def quarantine_bad_rows(spark, sf_dir):
    """Write each table once, split into accepted and quarantined rows by folder; return the reasons."""
    s = _src(spark, sf_dir)
    flagged = quality.flag_rule_breaks({t: s[t] for t in QUALITY_TABLES})
    root = new_work_dir(spark, "quarantine")
    for t, df in flagged.items():
        df.withColumn("accepted", F.size("__breaks") == 0).write.partitionBy("accepted").parquet(f"{root}/{t}")
    return quality.quarantine_reasons({t: spark.read.parquet(f"{root}/{t}").where("not accepted") for t in flagged})


def impute_signup_date(spark, sf_dir):
    return quality.impute_signup_date(_src(spark, sf_dir).users)


def clean_user_attributes(spark, sf_dir):
    return quality.clean_user_attributes(_src(spark, sf_dir).users)


def anonymised_users(spark, sf_dir):
    """Write the copy of user traits for publication, once no combination of them is found to be rare."""
    s = _src(spark, sf_dir)
    work_root(spark)
    published = traits.anonymised_users(s.users, s.churn_labels, 10).checkpoint()
    rarest = traits.rarest_traits(published)
    if rarest is not None and rarest < 10:
        raise ValueError(f"only {rarest} users share a combination of traits; nothing was written")
    out = new_work_dir(spark, "anonymised_users")
    published.write.parquet(out)
    return spark.read.parquet(out)


def user_row_hashes(spark, sf_dir):
    users = _src(spark, sf_dir).users
    return users.distinct().select("user_id", dims.user_row_hash().alias("record_hash"))


def user_net_changes(spark, sf_dir):
    s = _src(spark, sf_dir)
    from .operators.changes import net_changes
    return net_changes(s.users, s.users_next, "user_id")


def course_pairs(spark, sf_dir):
    from .operators.changes import course_pairs as pairs
    return pairs(_src(spark, sf_dir).languages, range(1, 7), 100)


def ingest_sources_job(spark, sf_dir):
    """Ingest the nine extracts into a fresh source area; report rows read and written."""
    s = _src(spark, sf_dir)
    return ingest_sources(spark, {t: s.path(t) for t in SOURCE_TABLES}, new_work_dir(spark, "sources"))


# --- warehouse ---------------------------------------------------------------------------------

def _warehouse_sources(spark, sf_dir) -> loads.Sources:
    s = _src(spark, sf_dir)
    return loads.Sources(s.languages, s.courses,
                         [loads.UserExtract(s.users, RUN_1), loads.UserExtract(s.users_next, RUN_2)],
                         s.user_courses, s.daily_activity, s.sessions, s.notifications, s.churn_labels)


def _new_warehouse(spark, name) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, name))


def dim_date(spark, sf_dir):
    """Write the calendar, and beside it a report of the source dates that it doesn't cover."""
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    calendar = loads.ensure_dim_date(wh)
    dims.dates_outside(calendar, {
        "daily_activity": (s.daily_activity, "activity_date"), "sessions": (s.sessions, "session_start"),
        "notifications": (s.notifications, "sent_date")}).write.parquet(f"{wh.root}/dates_outside_calendar")
    return calendar


def dim_language_load(spark, sf_dir):
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    for _ in range(2):
        wh.write_version("dim_language", dims.load_dim_language(wh.read("dim_language"), s.languages))
    return wh.read("dim_language")


def dim_course_load(spark, sf_dir):
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    lang = wh.write_version("dim_language", dims.load_dim_language(None, s.languages))
    for _ in range(2):
        wh.write_version("dim_course", dims.load_dim_course(wh.read("dim_course"), s.courses, lang))
    return wh.read("dim_course")


def dim_device_load(spark, sf_dir):
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    for users in (s.users, s.users_next):
        wh.write_version("dim_device", dims.load_dim_device(wh.read("dim_device"), users))
    return wh.read("dim_device")


def dim_notification_type_load(spark, sf_dir):
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    for _ in range(2):
        wh.write_version("dim_notification_type",
                         dims.load_dim_notification_type(wh.read("dim_notification_type"), s.notifications))
    return wh.read("dim_notification_type")


def dim_user_scd2(spark, sf_dir):
    src = _warehouse_sources(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    rejected = loads.refresh_dim_user_scd2(wh, src.user_extracts)
    for taken_at, ids in rejected.items():
        ids.write.parquet(f"{wh.root}/rejected_users/run={taken_at:%Y%m%d}")
    return wh.read("dim_user").select(*dims.SCD2_COLUMNS)


def dim_user_scd1_hashed(spark, sf_dir):
    s = _src(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    for users, run_date in ((s.users, RUN_1.date()), (s.users_next, RUN_2.date())):
        source = dims.prepare_user_source(users)
        source.rejected.write.parquet(f"{wh.root}/rejected_users/run={run_date:%Y%m%d}")
        wh.write_version("dim_user", dims.scd1_hashed_merge(wh.read("dim_user"), source.accepted, run_date))
    return wh.read("dim_user").select(*dims.SCD1_USER_COLUMNS)


def _gold(spark, sf_dir, only: str | None = None) -> Warehouse:
    wh = _new_warehouse(spark, "warehouse")
    loads.gold_load(wh, _warehouse_sources(spark, sf_dir), dt.datetime.now().replace(microsecond=0), only=only)
    return wh


def gold_load(spark, sf_dir):
    wh = _new_warehouse(spark, "warehouse")
    state = loads.gold_load(wh, _warehouse_sources(spark, sf_dir), dt.datetime.now().replace(microsecond=0))
    return state.select("job_name", "table_name", "high_water_ts", "last_rows_processed", "last_load_ts")


def fact_daily_activity_load(spark, sf_dir):
    return _gold(spark, sf_dir, "fact_daily_activity").read_fact("fact_daily_activity").select(*facts.DAILY_FACT_COLUMNS)


def fact_session_load(spark, sf_dir):
    return _gold(spark, sf_dir, "fact_session").read_fact("fact_session").select(*facts.SESSION_FACT_COLUMNS)


def fact_notification_load(spark, sf_dir):
    return _gold(spark, sf_dir, "fact_notification").read_fact("fact_notification").select(*facts.NOTIFICATION_FACT_COLUMNS)


def simplified_warehouse_load(spark, sf_dir):
    wh = _new_warehouse(spark, "warehouse")
    return loads.simplified_load(wh, _warehouse_sources(spark, sf_dir), [RUN_1.date(), RUN_2.date()])


def warehouse_engagement_report(spark, sf_dir):
    """Fill a simplified warehouse, name its tables in the catalog, and report from them."""
    wh = _new_warehouse(spark, "warehouse")
    loads.fill_simplified(wh, _warehouse_sources(spark, sf_dir), [RUN_1.date(), RUN_2.date()])
    database = wh.root.rsplit("/", 1)[-1].replace("-", "_")
    wh.ensure_tables(database)
    return reports.engagement_report(spark, database)


def erase_closed_accounts(spark, sf_dir):
    """Write the app tables and a filled warehouse without the accounts that the later extract lacks."""
    s, src = _src(spark, sf_dir), _warehouse_sources(spark, sf_dir)
    wh = _new_warehouse(spark, "warehouse")
    loads.gold_load(wh, src, dt.datetime.now().replace(microsecond=0))
    tables = {t: erasure.Owned(s[t]) for t in ("users", "user_courses", "daily_activity", "sessions", "notifications", "churn_labels")}
    return erasure.erase_accounts(tables | erasure.owned_tables(wh, src), erasure.closed_accounts(s.users, s.users_next), new_work_dir(spark, "erased"))


def clustered_fact_layout(spark, sf_dir):
    """Rows per (fact, month) of the facts as the gold load lays them out: partitioned by month,
    sorted by user within each partition."""
    wh = _gold(spark, sf_dir)
    return loads.fact_layout_report(wh, ("fact_daily_activity", "fact_session", "fact_notification"))
