-- Churned when idle more than 30 days before 2025-08-31.
WITH u AS (SELECT user_id, max(signup_date) AS signup_date FROM users GROUP BY user_id HAVING max(signup_date) IS NOT NULL),
     a AS (SELECT user_id, max(activity_date) AS last_active_date FROM daily_activity
           WHERE user_id IS NOT NULL AND lessons_completed > 0 AND activity_date <= DATE '2025-08-31' GROUP BY user_id),
     j AS (SELECT u.user_id, u.signup_date, a.last_active_date,
                  coalesce(a.last_active_date, u.signup_date) AS ref FROM u LEFT JOIN a USING (user_id))
SELECT user_id, date_diff('day', ref, DATE '2025-08-31') > 30 AS churn_flag,
       CASE WHEN date_diff('day', ref, DATE '2025-08-31') > 30 THEN CAST(ref + INTERVAL 31 DAY AS DATE) END AS churn_date,
       last_active_date,
       CAST(CASE WHEN date_diff('day', ref, DATE '2025-08-31') > 30
                 THEN date_diff('day', signup_date, CAST(ref + INTERVAL 31 DAY AS DATE))
                 ELSE date_diff('day', signup_date, DATE '2025-08-31') END AS INTEGER) AS retention_days
FROM j
