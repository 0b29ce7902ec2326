"""How long users stay, when they come back, and whom to remind: growth accounting, survival, returns and reminders.

Windows per user run over days or months, never over raw rows, so an account
with a tenth of all rows has no larger a window than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .activity import _date, active_days, distinct_rows
from .ordering import exact_quantiles


def user_lifecycle_monthly(activity: DataFrame, as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """Per month, how many active users are new, retained or returned, and how many of the month before were lost.

    Months run without gaps from the first with an active user to that of ``as_of``; later days are ignored.
    """
    last = F.trunc(_date(as_of), "month")
    months = (active_days(activity).where(F.col("activity_date") <= _date(as_of))
              .select("user_id", F.trunc("activity_date", "month").alias("month")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(by_user), F.lead("month").over(by_user)
    months = months.select("month", before.alias("before"), after.alias("after"))
    adjacent = F.col("before") == F.add_months("month", -1)
    active = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(adjacent).alias("retained_users"), F.count_if(~adjacent).alias("returned_users"))
    lost = (months.where(F.col("after").isNull() | (F.col("after") != F.add_months("month", 1)))
            .groupBy(F.add_months("month", 1).alias("month")).agg(F.count(F.lit(1)).alias("lost_users")))
    calendar = active.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    counts = ("active_users", "new_users", "retained_users", "returned_users", "lost_users")
    return (calendar.join(active, "month", "left").join(lost, "month", "left")
            .select("month", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))


def premium_flags(users: DataFrame) -> DataFrame:
    """Whether any row of a user says premium; users for whom no row says anything are left out."""
    return users.groupBy("user_id").agg(F.bool_or("is_premium").alias("is_premium")).where(F.col("is_premium").isNotNull())


def retention_survival(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Kaplan-Meier retention curves of premium and other users, with Greenwood's standard error.

    Users who haven't churned count as at risk up to their last known day.
    Rows are first reduced to one per group and day, so the running products
    cover as many rows as the app has days.
    """
    known = labels.where(F.col("churn_flag").isNotNull() & (F.col("retention_days") >= 0))
    days = (known.join(premium_flags(users), "user_id").groupBy("is_premium", F.col("retention_days").alias("day"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("churn_flag").alias("churned")))
    later = Window.partitionBy("is_premium").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("users").over(later)).where("churned > 0")
    so_far = Window.partitionBy("is_premium").orderBy("day")
    left = F.col("at_risk") - F.col("churned")
    term = F.try_divide(F.col("churned").cast("double"), F.col("at_risk").cast("double") * left)
    curve = at_risk.withColumn("survival", F.product(left / F.col("at_risk")).over(so_far)).withColumn("terms", F.sum(term).over(so_far))
    error = F.when(left > 0, F.col("survival") * F.sqrt("terms"))
    return curve.select("is_premium", "day", "at_risk", "churned", "survival", error.alias("std_error"))


def next_session_waits(notifications: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each notification with ``wait_minutes`` to the user's next session, NULL if none follows.

    A session at the very moment counts.  The next session is looked for
    among those of the same day, else it is the first of the next day that
    has any.  So the rows of a busy account are spread over its days, and
    those days over a fixed number of tasks.
    """
    tasks = shuffle_partitions(notifications.sparkSession)
    sent = distinct_rows(notifications, "notification_id", "user_id", "sent_date", "notification_type", "opened", "channel")
    known, unknown = sent.where("user_id is not null"), sent.where("user_id is null")
    starts = sessions.where("user_id is not null").select("user_id", F.col("session_start").alias("at"))  # repeats change no minimum
    no_time = F.lit(None).cast("timestamp_ntz")
    events = (known.select("user_id", F.col("sent_date").alias("at"), F.struct("notification_type", "opened", "channel").alias("sent"), no_time.alias("start"))
              .unionByName(starts.select("user_id", "at", F.lit(None).alias("sent"), F.col("at").alias("start")))
              .withColumn("day", F.to_date("at")).repartition(tasks, "user_id", "day"))
    days = events.groupBy("user_id", "day").agg(F.min("start").alias("first"))
    following = Window.partitionBy("user_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("user_id", "day", F.min("first").over(following).alias("next_day"))
    same_day = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = (events.withColumn("next", F.min("start").over(same_day)).where("sent is not null").join(days, ["user_id", "day"])
             .select("sent.*", "at", F.coalesce("next", "next_day").alias("next")))
    wait = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next")) / F.lit(6e7)
    return (found.select("notification_type", "opened", "channel", wait.alias("wait_minutes"))
            .unionByName(unknown.select("notification_type", "opened", "channel", F.lit(None).cast("double").alias("wait_minutes"))))


def notification_return_rate(notifications: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of notifications followed by a session within a day, and the median wait, by channel, type and whether opened."""
    names = ("channel", "notification_type", "opened")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).cast("string").alias("value")) for n in names]))
    waits = (next_session_waits(notifications, sessions).select("wait_minutes", each.alias("d"))
             .select("d.dimension", "d.value", "wait_minutes").where("value is not null").checkpoint())
    counts = waits.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("sends"), F.count_if(F.col("wait_minutes") <= 1440).alias("returned_24h"))
    medians = exact_quantiles(waits, "wait_minutes", [0.5], ["dimension", "value"]).select(
        "dimension", "value", F.col("quantile").alias("median_wait_minutes"))
    return counts.join(medians, ["dimension", "value"], "left").select(
        "dimension", "value", "sends", "returned_24h", (F.col("returned_24h") / F.col("sends")).alias("return_rate_24h"), "median_wait_minutes")


def streak_reminder_plan(activity: DataFrame, notifications: DataFrame, today: str | dt.date = "2025-08-31") -> DataFrame:
    """Users whose streak ends today unless they practise, with its length and the channel they open most.

    Left out are users already active today or already reminded.  A user who
    never opened a message of a known channel gets the channel most opened by all.
    """
    yesterday = F.date_sub(_date(today), 1)
    days = active_days(activity).where(F.col("activity_date") <= _date(today))
    back = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("activity_date"))) - 1
    running = F.date_add("activity_date", back) == yesterday
    streaks = (days.withColumn("running", running).groupBy("user_id")
               .agg(F.count_if("running").cast("int").alias("streak"), F.max("activity_date").alias("last")).where(F.col("last") == yesterday))
    sent = distinct_rows(notifications, "notification_id", "user_id", "sent_date", "notification_type", "opened", "channel").where(
        F.to_date("sent_date") <= _date(today))
    reminded = sent.where((F.to_date("sent_date") == _date(today)) & (F.lower(F.trim("notification_type")) == "streak reminder"))
    opened = sent.where(F.col("opened") & F.col("channel").isNotNull()).groupBy("user_id", "channel").agg(F.count(F.lit(1)).alias("n"))
    favourite = F.min(F.struct((-F.col("n")).alias("minus_n"), "channel"))["channel"]
    own = opened.groupBy("user_id").agg(favourite.alias("own"))
    overall = opened.groupBy("channel").agg(F.sum("n").alias("n")).agg(favourite.alias("c")).scalar()
    return (streaks.join(reminded.select("user_id"), "user_id", "left_anti").join(own, "user_id", "left")
            .select("user_id", "streak", F.coalesce("own", overall).alias("channel")))


def streak_reminder_effect(activity: DataFrame, notifications: DataFrame, as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """How often a running streak survives the day with and without a reminder, by its length and overall.

    A day is at risk if the day before it was active.  ``uplift`` is the
    difference of the two shares kept.  The row of streak 0 covers all lengths,
    its uplift weighted by reminded days, so that long streaks, which are kept
    more often anyway, count alike on both sides.
    """
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    day, before = F.col("activity_date"), F.lag("activity_date").over(by_user)
    first = F.when(before.isNull() | (before != F.date_sub(day, 1)), day)
    at_risk = (active_days(activity).where(day <= _date(as_of)).withColumn("first", first)
               .select("user_id", F.date_add(day, 1).alias("day"), (F.datediff(day, F.max("first").over(by_user)) + 1).alias("streak"),
                       F.coalesce(F.lead("activity_date").over(by_user) == F.date_add(day, 1), F.lit(False)).alias("kept"))
               .where(F.col("day") <= _date(as_of)))
    reminded = (notifications.where(F.lower(F.trim("notification_type")) == "streak reminder")
                .select("user_id", F.to_date("sent_date").alias("day"), F.lit(True).alias("reminded")).distinct())
    with_reminder, kept = F.col("reminded").isNotNull(), F.col("kept")
    lengths = at_risk.join(reminded, ["user_id", "day"], "left").groupBy("streak").agg(
        F.count_if(with_reminder).alias("reminded_days"), F.count_if(with_reminder & kept).alias("reminded_kept"),
        F.count_if(~with_reminder).alias("other_days"), F.count_if(~with_reminder & kept).alias("other_kept"))
    uplift = F.try_divide("reminded_kept", "reminded_days") - F.try_divide("other_kept", "other_days")
    lengths = lengths.withColumn("uplift", uplift)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reminded_days", "reminded_kept", "other_days", "other_kept")]
    weight = F.when(F.col("uplift").isNotNull(), F.col("reminded_days"))
    overall = lengths.agg(*counts, F.try_divide(F.sum(F.col("uplift") * weight), F.sum(weight)).alias("uplift"))
    return lengths.unionByName(overall.withColumn("streak", F.lit(0)))
