"""What was known about each active user at past month ends, and a forecast of churn learned from it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .activity import _date, distinct_rows

#: Days that a snapshot looks back, and days without activity after it that make a user churned.
LOOK_BACK, CHURN_DAYS = 30, 31
FEATURES = ("tenure_days", "days_since_active", "streak", "active_days_7", "active_days_30", "lessons_30", "xp_30",
            "sessions_30", "notifications_30", "opened_30")


def _user_days(activity: DataFrame, sessions: DataFrame, notifications: DataFrame) -> DataFrame:
    """One row per user and day with any event: its totals, and on active days the ``streak`` that ends there."""
    logged = distinct_rows(activity, "activity_id", "user_id", "activity_date", "lessons_completed", "xp_gained")
    begun = distinct_rows(sessions, "session_id", "user_id", "session_start")
    sent = distinct_rows(notifications, "notification_id", "user_id", "sent_date", "opened")
    one = F.lit(1).cast("long")
    events = [logged.select("user_id", F.col("activity_date").alias("day"), F.col("lessons_completed").cast("long").alias("lessons"),
                            F.col("xp_gained").cast("long").alias("xp"), (F.col("lessons_completed") > 0).alias("active")),
              begun.select("user_id", F.to_date("session_start").alias("day"), one.alias("sessions")),
              sent.select("user_id", F.to_date("sent_date").alias("day"), one.alias("notifications"), F.when(F.col("opened"), one).alias("opened"))]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).where("user_id is not null")
    tasks = shuffle_partitions(activity.sparkSession)
    days = events.repartition(tasks, "user_id", "day").groupBy("user_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("lessons", "xp", "sessions", "notifications", "opened")], F.coalesce(F.max("active"), F.lit(False)).alias("active"))
    day, by_user = F.col("day"), Window.partitionBy("user_id").orderBy("day")
    before = F.max(F.when(F.col("active"), day)).over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.col("active") & (before.isNull() | (before != F.date_sub(day, 1))), day)
    streak = F.when(F.col("active"), F.datediff(day, F.max("first").over(by_user)) + 1)
    return (days.repartition(tasks, "user_id").withColumn("first", first)
            .withColumn("streak", streak).drop("first", "active"))


def churn_snapshots(users: DataFrame, activity: DataFrame, sessions: DataFrame, notifications: DataFrame,
                    first: str | dt.date = "2023-09-30", last: str | dt.date = "2025-07-31") -> DataFrame:
    """One row per month end from ``first`` to ``last`` and user active in the 31 days up to it.

    Every day is dealt to the few month ends that look back on it, or whose
    outcome it decides, so all snapshots come from one aggregation.  Events are
    first reduced to one row per user and day, which stay where their user is.  Only
    ``churned_next`` (no active day in the 31 days after) looks ahead.
    """
    day = F.col("day")
    events = _user_days(activity, sessions, notifications)
    month_ends = F.array(*[F.last_day(F.add_months(day, k)) for k in range(-2, 2)])
    dealt = (events.withColumn("snapshot_date", F.explode(month_ends))
             .where(F.col("snapshot_date").between(_date(first), _date(last)))
             .withColumn("ago", F.datediff("snapshot_date", day)).where(F.col("ago").between(-CHURN_DAYS, LOOK_BACK)))
    ago, active = F.col("ago"), F.col("streak").isNotNull()
    within = lambda n: ago.between(0, n - 1)
    total = lambda c: F.coalesce(F.sum(F.when(within(30), F.col(c))), F.lit(0)).alias(f"{c}_30")
    rows = dealt.groupBy("snapshot_date", "user_id").agg(
        F.min(F.when(active & (ago >= 0), ago)).alias("days_since_active"), F.coalesce(F.max(F.when(ago == 0, F.col("streak"))), F.lit(0)).alias("streak"),
        F.count_if(active & within(7)).alias("active_days_7"), F.count_if(active & within(30)).alias("active_days_30"),
        *[total(c) for c in ("lessons", "xp", "sessions", "notifications", "opened")],
        (F.count_if(active & (ago < 0)) == 0).alias("churned_next")).where("days_since_active is not null")
    signups = users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
    return rows.join(signups, "user_id", "left").select(
        "snapshot_date", "user_id", F.datediff("snapshot_date", "signup_date").alias("tenure_days"), "days_since_active", "streak",
        "active_days_7", "active_days_30", "lessons_30", "xp_30", "sessions_30", "notifications_30", "opened_30", "churned_next")


@dataclass
class Forecast:
    """A fitted model, its scores, and how well they rank each scored snapshot."""

    model: PipelineModel
    scores: DataFrame
    quality: DataFrame


def churn_forecast(snapshots: DataFrame, learn_until: str | dt.date = "2025-02-28", score_from: str | dt.date = "2025-03-31") -> Forecast:
    """Learn from early snapshots who churns next, and score later ones.

    The outcomes of the snapshots learned from are known before the first
    scored one.  ``scores`` has ``snapshot_date, user_id, churn_risk``;
    ``quality`` has the area under the ROC curve of each scored snapshot and, with a NULL date, of all of them.
    """
    shares = {"trend": F.try_divide(F.col("active_days_7") * 30.0, F.col("active_days_30") * 7.0),
              "opened_share": F.try_divide(F.col("opened_30").cast("double"), F.col("notifications_30"))}
    ready = snapshots.withColumns({c: F.col(c).cast("double") for c in FEATURES}).withColumns(shares).withColumn("label", F.col("churned_next").cast("double"))
    inputs = [*FEATURES, *shares]
    filled = [f"{c}_filled" for c in inputs]
    model = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"), VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(ready.where(F.col("snapshot_date") <= _date(learn_until)))
    scored = model.transform(ready.where(F.col("snapshot_date") >= _date(score_from)))
    judge = BinaryClassificationEvaluator(metricName="areaUnderROC")
    dates = [r[0] for r in scored.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]  # one per month
    figures = [(d, judge.evaluate(scored.where(F.col("snapshot_date") == F.lit(d)))) for d in dates] + [(None, judge.evaluate(scored))]
    quality = snapshots.sparkSession.createDataFrame(figures, "snapshot_date date, area_under_roc double")
    return Forecast(model, scored.select("snapshot_date", "user_id", vector_to_array("probability")[1].alias("churn_risk")), quality)
