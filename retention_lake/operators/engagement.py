"""Notification, session and course engagement metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clamp, flag_as_int, session_minutes
from .activity import distinct_rows, first_enrolment

NOTIFICATION_DIMENSIONS = ("channel", "notification_type")


def notifications_per_user(notifications: DataFrame) -> DataFrame:
    """Notifications per user over distinct rows, whatever the channel; most notified first."""
    return (distinct_rows(notifications, "notification_id", "user_id").where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("notifications"))
            .orderBy(F.desc("notifications"), F.asc("user_id")))


def notification_exposure(users: DataFrame, labels: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per labelled user: churn flag, retention, and notifications with a known channel (0 if none)."""
    known = (distinct_rows(notifications, "notification_id", "user_id", "channel")
             .where(F.col("channel").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    labelled = labels.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return (labelled.join(known, "user_id", "left")
            .select("user_id", "churn_flag", "retention_days",
                    F.coalesce("n", F.lit(0)).cast("long").alias("notifications")))


def _stack_dimensions(df: DataFrame, dims: Sequence[str], keep: Sequence[str]) -> DataFrame:
    exploded = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("s"))
    return (exploded.select(F.col("s.dimension").alias("dimension"), F.col("s.value").alias("value"), *keep)
            .where(F.col("value").isNotNull()))


def open_rate_by(notifications: DataFrame, dims: Sequence[str] = NOTIFICATION_DIMENSIONS) -> DataFrame:
    """Share of notifications opened, per channel and per notification type."""
    rows = distinct_rows(notifications, "notification_id", "opened", *dims).where(F.col("opened").isNotNull())
    return (_stack_dimensions(rows, dims, ["opened"]).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("sends"), F.avg(flag_as_int("opened")).alias("open_rate")))


def click_through_by(notifications: DataFrame, dims: Sequence[str] = NOTIFICATION_DIMENSIONS) -> DataFrame:
    """Clicks per send and per open, per channel and per notification type."""
    rows = distinct_rows(notifications, "notification_id", "opened", "clicked", *dims)
    agg = (_stack_dimensions(rows, dims, ["opened", "clicked"]).groupBy("dimension", "value")
           .agg(F.count(F.lit(1)).alias("sends"),
                F.count(F.when(F.col("opened"), 1)).alias("opens"),
                F.count(F.when(F.col("clicked"), 1)).alias("clicks")))
    return agg.select("dimension", "value", "sends", "opens", "clicks",
                      (F.col("clicks") / F.col("sends")).alias("clicks_per_send"),
                      F.when(F.col("opens") > 0, F.col("clicks") / F.col("opens")).alias("clicks_per_open"))


def skill_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per skill practiced (exact text), most frequent first."""
    return (distinct_rows(sessions, "session_id", "skill_practiced").where(F.col("skill_practiced").isNotNull())
            .groupBy("skill_practiced").agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc("sessions"), F.asc("skill_practiced")))


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Per distinct session: length in minutes, and accuracy bounded to 50-100."""
    rows = distinct_rows(sessions, "session_id", "user_id", "session_start", "session_end", "accuracy_percentage")
    return rows.select(
        "session_id", "user_id", session_minutes().alias("session_minutes"),
        clamp("accuracy_percentage", 50.0, 100.0).cast("double").alias("accuracy_clamped"))


def daily_engagement_summary(activity: DataFrame, sessions: DataFrame,
                             notifications: DataFrame) -> DataFrame:
    """App-wide engagement per calendar day across activity, sessions and notifications.

    Each table is reduced to one row per day first; the three small daily
    tables are then combined by a union and one aggregation.
    """
    act = distinct_rows(activity, "activity_id", "user_id", "activity_date", "lessons_completed", "xp_gained")
    day_users = (act.where(F.col("user_id").isNotNull() & (F.col("lessons_completed") > 0))
                 .select("user_id", F.col("activity_date").alias("day")).distinct()
                 .groupBy("day").agg(F.count(F.lit(1)).alias("active_users")))
    day_totals = act.groupBy(F.col("activity_date").alias("day")).agg(
        F.sum("lessons_completed").alias("lessons"), F.sum("xp_gained").alias("xp"))
    day_sessions = (distinct_rows(sessions, "session_id", "session_start")
                    .groupBy(F.to_date("session_start").alias("day"))
                    .agg(F.count(F.lit(1)).alias("sessions")))
    day_notes = (distinct_rows(notifications, "notification_id", "sent_date", "opened", "clicked")
                 .groupBy(F.to_date("sent_date").alias("day"))
                 .agg(F.count(F.lit(1)).alias("notifications"),
                      F.count(F.when(F.col("opened"), 1)).alias("opened"),
                      F.count(F.when(F.col("clicked"), 1)).alias("clicked")))
    parts = [day_users, day_totals, day_sessions, day_notes]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    measures = ["active_users", "lessons", "xp", "sessions", "notifications", "opened", "clicked"]
    return (combined.where(F.col("day").isNotNull()).groupBy("day")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]))


def course_enrolment_summary(user_courses: DataFrame, courses: DataFrame,
                             languages: DataFrame) -> DataFrame:
    """Enrolments, distinct learners and mean XP per course, with both language names."""
    per_course = user_courses.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrolments"), F.count_distinct("user_id").alias("learners"),
        F.avg("total_xp").alias("avg_total_xp"))
    names = languages.groupBy("language_id").agg(F.min("language_name").alias("language_name"))
    target = names.select(F.col("language_id").alias("target_language_id"),
                          F.col("language_name").alias("target_language"))
    base = names.select(F.col("language_id").alias("base_language_id"),
                        F.col("language_name").alias("base_language"))
    out = (courses.select("course_id", "target_language_id", "base_language_id")
           .join(target, "target_language_id", "left").join(base, "base_language_id", "left")
           .join(per_course, "course_id", "left"))
    return out.select("course_id", "target_language", "base_language",
                      F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"),
                      F.coalesce("learners", F.lit(0)).cast("long").alias("learners"),
                      "avg_total_xp")


def click_rates_per_user(notifications: DataFrame) -> DataFrame:
    """Per user: notifications, and shares opened and clicked among non-NULL flags."""
    return (distinct_rows(notifications, "notification_id", "user_id", "opened", "clicked")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("notifications"),
                                    F.avg(flag_as_int("opened")).alias("open_rate"),
                                    F.avg(flag_as_int("clicked")).alias("click_rate")))


def mended_sessions(sessions: DataFrame, user_courses: DataFrame) -> DataFrame:
    """Distinct sessions with the enrolment and course that they belong to.

    A link is sound if it names an enrolment of the session's own user.  Other
    sessions go to the user's first enrolment (``mended``), or to none.
    """
    rows = distinct_rows(sessions, "session_id", "user_id", "user_course_id", "session_start", "session_end")
    own = user_courses.where("user_id is not null").select("user_id", "user_course_id", F.struct("user_course_id", "course_id").alias("own")).distinct()
    first = first_enrolment(user_courses).select("user_id", F.struct("user_course_id", "course_id").alias("first"))
    linked = rows.join(own, ["user_id", "user_course_id"], "left").join(first, "user_id", "left")
    enrolment = F.coalesce("own", "first")
    return linked.select("session_id", "user_id", enrolment["user_course_id"].alias("user_course_id"), enrolment["course_id"].alias("course_id"),
                         (F.col("own").isNull() & F.col("first").isNotNull()).alias("mended"), "session_start", "session_end")


def course_learning_time(mended: DataFrame, courses: DataFrame) -> DataFrame:
    """Sessions, learners and minutes per course; NULL stands for sessions without a known course.

    Sessions are summed per learner first, so a busy account or course is no
    larger a group than others.  Sessions that end before they start add no minutes.
    """
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    per_learner = mended.groupBy("course_id", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("mended").alias("mended"), F.sum(F.when(length >= 0, length)).alias("length"))
    known = courses.select("course_id", F.col("course_id").alias("known")).distinct()
    per_learner = per_learner.join(known, "course_id", "left").groupBy("known", "user_id").agg(*[F.sum(c).alias(c) for c in ("sessions", "mended", "length")])
    per_course = per_learner.groupBy("known").agg(F.sum("sessions").alias("sessions"), F.sum("mended").alias("mended"),
                                                  F.count("user_id").alias("learners"), F.sum("length").alias("length"))
    rows = known.select("known").unionByName(mended.sparkSession.range(1).select(F.lit(None).cast("long").alias("known")))
    counts = [F.coalesce(f"t.{c}", F.lit(0)).alias(c) for c in ("sessions", "mended", "learners")]
    return rows.alias("r").join(per_course.alias("t"), F.col("r.known").eqNullSafe(F.col("t.known")), "left").select(
        F.col("r.known").alias("course_id"), *counts, (F.coalesce("t.length", F.lit(0)) / F.lit(6e7)).alias("minutes"))
