-- Last day with lessons per user and days from signup to it (0 if never active).
WITH u AS (SELECT user_id, max(signup_date) AS signup_date FROM users GROUP BY user_id),
     a AS (SELECT user_id, max(activity_date) AS last_active_date FROM daily_activity
           WHERE user_id IS NOT NULL AND lessons_completed > 0 GROUP BY user_id)
SELECT u.user_id, a.last_active_date,
       CAST(CASE WHEN a.last_active_date IS NULL THEN 0
                 ELSE date_diff('day', u.signup_date, a.last_active_date) END AS INTEGER) AS retention_days
FROM u LEFT JOIN a USING (user_id)
