"""What users have in common: one value per trait and user, dashboard figures by trait, and a copy safe to publish."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clamp
from .activity import _date, distinct_rows

DASHBOARD_FILTERS = ("country", "device_type", "learning_motivation", "is_premium")
PUBLISHED_TRAITS = ("country", "age_band", "gender")


def only_value(name: str) -> Column:
    """Aggregate: the one non-NULL value of a group; NULL if it has none or several."""
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)


def user_traits(rows: DataFrame, traits: Sequence[str]) -> DataFrame:
    """One row per user_id with the value that the user's rows agree on, per trait."""
    return rows.groupBy("user_id").agg(*map(only_value, traits))


def retention_dashboard(users: DataFrame, activity: DataFrame, as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """Active and retained users, active days and lessons per month, for every set of user filters.

    ``filters`` adds 1, 2, 4 and 8 for the filters of the set, in the order of
    ``DASHBOARD_FILTERS``; columns outside the set are NULL.  Every user has one
    value per filter, so figures are first summed per combination of all of
    them, and the sets are sums over those few rows.
    """
    rows = distinct_rows(activity, "activity_id", "user_id", "activity_date", "lessons_completed").where(
        F.col("user_id").isNotNull() & (F.col("activity_date") <= _date(as_of)))
    days = rows.groupBy("user_id", "activity_date").agg(
        F.coalesce(F.max(F.col("lessons_completed") > 0), F.lit(False)).alias("active"), F.sum("lessons_completed").alias("lessons"))
    months = (days.groupBy("user_id", F.trunc("activity_date", "month").alias("month"))
              .agg(F.count_if("active").alias("active_days"), F.sum("lessons").alias("lessons")).where("active_days > 0"))
    following = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    months = months.withColumn("retained", F.coalesce(following == F.add_months("month", 1), F.lit(False)))
    traits = user_traits(users.withColumns({"country": F.substring("country", 1, 49), "device_type": F.upper("device_type")}), DASHBOARD_FILTERS)
    finest = months.join(traits, "user_id", "left").groupBy("month", *DASHBOARD_FILTERS).agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("retained").alias("retained_users"),
        F.sum("active_days").alias("active_days"), F.sum("lessons").alias("lessons"))
    figures = ("active_users", "retained_users", "active_days", "lessons")
    sets = finest.withColumn("filters", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DASHBOARD_FILTERS) - 1))))
    chosen = [F.when(F.col("filters").bitwiseAND(2 ** i) > 0, F.col(c)).alias(c) for i, c in enumerate(DASHBOARD_FILTERS)]
    summed = sets.select("month", "filters", *chosen, *figures).groupBy("month", "filters", *DASHBOARD_FILTERS).agg(*[F.sum(c).alias(c) for c in figures])
    over = F.col("month") < F.trunc(_date(as_of), "month")  # the month of as_of has no month after it yet
    return summed.withColumn("retained_users", F.when(over, F.col("retained_users")))


def rare_traits_hidden(combinations: DataFrame, traits: Sequence[str], at_least: int) -> DataFrame:
    """What is left to show of each combination of traits, given with its number of users ``n``.

    The traits are hidden one after the other, each in all combinations that,
    as the step before left them, fewer than ``at_least`` users share.  Adds
    ``shown``, a struct of the traits, or NULL where even that is too rare.
    """
    shown = combinations.withColumn("shown", F.struct(*traits))
    users = F.sum("n").over(Window.partitionBy("shown"))
    for trait in traits:
        shown = shown.withColumn("users", users).withColumn("shown", F.struct(*[
            (F.when(F.col("users") >= at_least, F.col("shown")[t]) if t == trait else F.col("shown")[t]).alias(t) for t in traits]))
    return shown.withColumn("users", users).withColumn("shown", F.when(F.col("users") >= at_least, F.col("shown"))).drop("users")


def anonymised_users(users: DataFrame, labels: DataFrame, at_least: int = 10) -> DataFrame:
    """Traits and churn outcome of every user, without ids, each combination of traits shared by ``at_least`` users.

    Rare countries are hidden first, then age bands, then genders; users whose
    traits stay rare are left out.  Rows come in an order drawn anew in every run.
    """
    age_band = (F.floor(clamp("age", 18, 100) / 10) * 10).cast("int")
    each = user_traits(users.withColumn("age_band", age_band), PUBLISHED_TRAITS)
    combinations = rare_traits_hidden(each.groupBy(*PUBLISHED_TRAITS).agg(F.count(F.lit(1)).alias("n")), PUBLISHED_TRAITS, at_least)
    same = [F.col(f"u.{t}").eqNullSafe(F.col(f"c.{t}")) for t in PUBLISHED_TRAITS]
    kept = each.alias("u").join(combinations.where("shown is not null").alias("c"), same).select("u.user_id", "c.shown")
    outcome = user_traits(labels, ("churn_flag", "retention_days"))
    draw = F.xxhash64(F.lit(secrets.token_hex(16)), "user_id")  # the same for a row whose task is run again
    return (kept.join(outcome, "user_id", "left").withColumn("draw", draw).repartitionByRange("draw").sortWithinPartitions("draw")
            .select("shown.country", "shown.age_band", "shown.gender", "churn_flag", F.floor(F.col("retention_days") / 30).cast("int").alias("retention_months")))


def rarest_traits(published: DataFrame) -> int | None:
    """The number of rows that share the rarest combination of published traits; None without rows."""
    return published.groupBy(*PUBLISHED_TRAITS).count().agg(F.min("count")).first()[0]
