-- Repaired churn labels; every rule reads the values from before the repair.
WITH u AS (SELECT user_id, max(signup_date) AS s FROM users GROUP BY user_id),
     j AS (SELECT l.*, u.s, u.user_id IS NOT NULL AS matched,
                  coalesce(l.retention_days < 31, false) AS short FROM churn_labels l LEFT JOIN u USING (user_id)),
     f AS (SELECT *, CASE WHEN short THEN false ELSE churn_flag END AS f FROM j)
SELECT user_id,
       CASE WHEN matched THEN f ELSE churn_flag END AS churn_flag,
       CASE WHEN matched AND short THEN NULL ELSE churn_date END AS churn_date,
       CASE WHEN NOT matched THEN last_active_date
            WHEN coalesce(NOT f, false) THEN CASE WHEN coalesce(last_active_date < s, false) THEN s ELSE last_active_date END
            WHEN coalesce(last_active_date < s, false) THEN s
            WHEN coalesce(last_active_date > CAST(churn_date - INTERVAL 31 DAY AS DATE), false)
                 THEN CAST(churn_date - INTERVAL 31 DAY AS DATE)
            ELSE last_active_date END AS last_active_date,
       churn_reason_category,
       CAST(CASE WHEN NOT matched THEN retention_days
                 WHEN coalesce(f, false) THEN date_diff('day', s, churn_date)
                 ELSE date_diff('day', s, DATE '2025-08-31') END AS INTEGER) AS retention_days,
       reactivation_attempts
FROM f
