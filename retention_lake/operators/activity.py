"""Activity-derived user metrics: last active day, churn labels, streaks, dense daily series.

All of these first reduce daily_activity to one row per (user, day).  That
bounds every per-user window by the number of calendar days in the history,
however many rows a single account (a monitoring account, say) logs per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions


def _date(value: str | dt.date):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def user_signups(users: DataFrame, require_signup: bool = False) -> DataFrame:
    """One row per distinct user_id with its (non-NULL) signup date."""
    out = users.groupBy("user_id").agg(F.max("signup_date").alias("signup_date"))
    return out.where(F.col("signup_date").isNotNull()) if require_signup else out


def distinct_rows(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """``key`` and ``columns`` of the distinct rows of ``df``, whose repeated keys are exact repeats.

    All columns are grouped by, so Spark removes repeats by hash and shuffles
    no column that isn't named.  Rows are dealt by ``key`` first: hardly any
    repeat, so a search for repeats before the shuffle would only hold a whole
    file split in memory.
    """
    return df.select(key, *columns).repartition(shuffle_partitions(df.sparkSession), key).distinct()


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) on which the user completed a lesson."""
    return (activity.where(F.col("user_id").isNotNull() & (F.col("lessons_completed") > 0))
            .select("user_id", "activity_date").distinct())


def day_activity_flags(activity: DataFrame) -> DataFrame:
    """One row per logged (user_id, activity_date) with an ``active`` flag."""
    return (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "activity_date")
            .agg(F.coalesce(F.max(F.col("lessons_completed") > 0), F.lit(False)).alias("active")))


def activity_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user: last day with lessons, and days from signup to it (0 if never active)."""
    last = active_days(activity).groupBy("user_id").agg(F.max("activity_date").alias("last_active_date"))
    joined = user_signups(users).join(last, "user_id", "left")
    retention = (F.when(F.col("last_active_date").isNull(), F.lit(0))
                 .otherwise(F.datediff("last_active_date", "signup_date")))
    return joined.select("user_id", "last_active_date", retention.cast("int").alias("retention_days"))


def label_churn(users: DataFrame, activity: DataFrame, as_of: str | dt.date = "2025-08-31",
                days: int = 30) -> DataFrame:
    """Churn labels from activity: churned when idle more than ``days`` days before ``as_of``.

    The idle span counts from the last active day, or from signup for users
    never active.  A churned user's churn date is that reference day plus
    ``days + 1``; retention runs from signup to the churn date, else to ``as_of``.
    """
    as_of_c = _date(as_of)
    last = (active_days(activity).where(F.col("activity_date") <= as_of_c)
            .groupBy("user_id").agg(F.max("activity_date").alias("last_active_date")))
    base = user_signups(users, require_signup=True).join(last, "user_id", "left")
    reference = F.coalesce(F.col("last_active_date"), F.col("signup_date"))
    churned = F.datediff(as_of_c, reference) > days
    churn_date = F.when(churned, F.date_add(reference, days + 1))
    retention = F.when(churned, F.datediff(churn_date, F.col("signup_date"))).otherwise(
        F.datediff(as_of_c, F.col("signup_date")))
    return base.select("user_id", churned.alias("churn_flag"), churn_date.alias("churn_date"),
                       "last_active_date", retention.cast("int").alias("retention_days"))


def activity_streaks(activity: DataFrame) -> DataFrame:
    """Per user and logged day, the running count of consecutive active days (0 when idle).

    Consecutive active days form islands: along a user's active days in date
    order, ``date - row_number`` is constant within an island, and a calendar
    day without activity (idle or missing) starts a new one.
    """
    days = day_activity_flags(activity)
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    active = (days.where("active")
              .withColumn("island", F.date_sub("activity_date", F.row_number().over(by_user)))
              .withColumn("streak", F.row_number().over(
                  Window.partitionBy("user_id", "island").orderBy("activity_date")))
              .select("user_id", "activity_date", "streak"))
    return (days.join(active, ["user_id", "activity_date"], "left")
            .select("user_id", "activity_date", F.coalesce("streak", F.lit(0)).cast("int").alias("streak")))


def longest_streaks(activity: DataFrame) -> DataFrame:
    """Per user, the most consecutive active calendar days."""
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    islands = (active_days(activity)
               .withColumn("island", F.date_sub("activity_date", F.row_number().over(by_user)))
               .groupBy("user_id", "island").count())
    return islands.groupBy("user_id").agg(F.max("count").cast("int").alias("longest_streak"))


def densify_daily(users: DataFrame, activity: DataFrame,
                  as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """One row per user per calendar day from signup to ``as_of``, idle days zero.

    Measures are sums over the distinct activity rows of the day.
    """
    as_of_c = _date(as_of)
    calendar = (user_signups(users, require_signup=True)
                .where(F.col("signup_date") <= as_of_c)
                .select("user_id", F.explode(F.sequence("signup_date", as_of_c)).alias("activity_date")))
    sums = (distinct_rows(activity, "activity_id", "user_id", "activity_date", "lessons_completed", "xp_gained",
                          "time_spent_minutes").where(F.col("user_id").isNotNull())
            .groupBy("user_id", "activity_date")
            .agg(F.sum("lessons_completed").alias("l"), F.sum("xp_gained").alias("x"),
                 F.sum("time_spent_minutes").alias("t")))
    joined = calendar.join(sums, ["user_id", "activity_date"], "left")
    return joined.select(
        "user_id", "activity_date",
        F.coalesce("l", F.lit(0)).cast("long").alias("lessons_completed"),
        F.coalesce("x", F.lit(0)).cast("long").alias("xp_gained"),
        F.coalesce("t", F.lit(0.0)).cast("double").alias("time_spent_minutes"))


def first_enrolment(user_courses: DataFrame) -> DataFrame:
    """Each user's enrolment with the lowest user_course_id."""
    first = F.min_by(F.struct("user_course_id", "course_id", "start_date"), F.col("user_course_id"))
    return (user_courses.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(first.alias("e"))
            .select("user_id", "e.user_course_id", "e.course_id", "e.start_date"))


def cohort_retention(users: DataFrame, activity: DataFrame, as_of: str | dt.date = "2025-08-31",
                     offsets: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Share of each signup-month cohort active on day N after signup, among users old enough."""
    as_of_c = _date(as_of)
    eligible = (user_signups(users, require_signup=True)
                .select("user_id", "signup_date",
                        F.explode(F.array(*[F.lit(int(o)) for o in offsets])).alias("day_offset"))
                .withColumn("activity_date", F.date_add("signup_date", F.col("day_offset")))
                .where(F.col("activity_date") <= as_of_c))
    hits = active_days(activity).withColumn("hit", F.lit(1))
    joined = eligible.join(hits, ["user_id", "activity_date"], "left")
    return (joined.groupBy(F.trunc("signup_date", "month").alias("cohort_month"), "day_offset")
            .agg(F.count(F.lit(1)).alias("eligible"), F.count("hit").alias("retained"))
            .withColumn("retention_rate", F.col("retained") / F.col("eligible"))
            .select("cohort_month", F.col("day_offset").cast("int"), "eligible", "retained",
                    "retention_rate"))


def repair_churn_labels(labels: DataFrame, users: DataFrame,
                        as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """Repair stored churn labels against signup dates, every rule reading pre-repair values.

    Short retention (under 31 days) clears the flag and churn date; last-active
    dates before signup move to signup, and for churners they are capped at 31
    days before the churn date; retention is recomputed to the churn date for
    churners, else to ``as_of``.  Labels without a matching user are unchanged.
    Comparisons with NULL are false and fall to the else branch.
    """
    as_of_c = _date(as_of)
    signups = user_signups(users).select("user_id", F.col("signup_date").alias("__s"),
                                         F.lit(True).alias("__matched"))
    j = labels.join(signups, "user_id", "left")
    s, flag, cd, la, ret = (F.col("__s"), F.col("churn_flag"), F.col("churn_date"),
                            F.col("last_active_date"), F.col("retention_days"))
    short = F.coalesce(ret < 31, F.lit(False))
    f = F.when(short, F.lit(False)).otherwise(flag)
    cap = F.date_sub(cd, 31)
    new_last = (F.when(F.coalesce(~f, F.lit(False)),
                       F.when(F.coalesce(la < s, F.lit(False)), s).otherwise(la))
                .otherwise(F.when(F.coalesce(la < s, F.lit(False)), s)
                           .when(F.coalesce(la > cap, F.lit(False)), cap).otherwise(la)))
    new_ret = F.when(F.coalesce(f, F.lit(False)), F.datediff(cd, s)).otherwise(F.datediff(as_of_c, s))
    matched = F.col("__matched").isNotNull()
    return j.select(
        "user_id",
        F.when(matched, f).otherwise(flag).alias("churn_flag"),
        F.when(matched, F.when(short, F.lit(None)).otherwise(cd)).otherwise(cd).alias("churn_date"),
        F.when(matched, new_last).otherwise(la).alias("last_active_date"),
        "churn_reason_category",
        F.when(matched, new_ret).otherwise(ret).cast("int").alias("retention_days"),
        "reactivation_attempts")
