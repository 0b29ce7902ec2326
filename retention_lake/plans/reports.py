"""Reports answered by the warehouse's own tables, read by name and joined by stored keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ENGAGEMENT = """
WITH dated AS (
    SELECT 'fact_daily_activity' AS fact, date_id, user_sk, lessons_completed, xp_gained, NULL AS opened FROM {db}.fact_daily_activity
    UNION ALL SELECT 'fact_session', date_id, user_sk, NULL, NULL, NULL FROM {db}.fact_session
    UNION ALL SELECT 'fact_notification', date_id, user_sk, NULL, NULL, opened FROM {db}.fact_notification),
per_user AS (
    SELECT date_id, user_sk, coalesce(bool_or(lessons_completed > 0), false) AS active,
           sum(lessons_completed) AS lessons, sum(xp_gained) AS xp, count_if(fact = 'fact_session') AS sessions,
           count_if(fact = 'fact_notification') AS notifications, count_if(opened) AS opened
    FROM dated GROUP BY date_id, user_sk)
SELECT d.year, d.month, u.learning_motivation, count(DISTINCT if(active, f.user_sk, NULL)) AS active_users,
       coalesce(sum(lessons), 0) AS lessons, coalesce(sum(xp), 0) AS xp, sum(sessions) AS sessions,
       sum(notifications) AS notifications, sum(opened) AS opened
FROM per_user f LEFT JOIN {db}.dim_date d ON d.date_id = f.date_id LEFT JOIN {db}.dim_user u ON u.user_sk = f.user_sk
GROUP BY d.year, d.month, u.learning_motivation
"""


def engagement_report(spark: SparkSession, database: str) -> DataFrame:
    """Monthly engagement by learning motivation from the three facts of ``database``.

    Facts are reduced to a row per user and day before they meet the
    dimensions.  Rows whose keys have no dimension row count under NULL.
    """
    return spark.sql(_ENGAGEMENT.replace("{db}", database))
