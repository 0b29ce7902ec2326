-- Share of each signup-month cohort active on day 1, 7 and 30.
WITH u AS (SELECT user_id, max(signup_date) AS s FROM users GROUP BY user_id HAVING max(signup_date) IS NOT NULL),
     o AS (SELECT unnest([1, 7, 30]) AS day_offset),
     e AS (SELECT u.user_id, u.s, o.day_offset, CAST(u.s + o.day_offset AS DATE) AS d FROM u, o
           WHERE CAST(u.s + o.day_offset AS DATE) <= DATE '2025-08-31'),
     act AS (SELECT DISTINCT user_id, activity_date FROM daily_activity WHERE user_id IS NOT NULL AND lessons_completed > 0)
SELECT CAST(date_trunc('month', e.s) AS DATE) AS cohort_month, CAST(e.day_offset AS INTEGER) AS day_offset,
       count(*) AS eligible, count(act.user_id) AS retained, count(act.user_id) / count(*) AS retention_rate
FROM e LEFT JOIN act ON act.user_id = e.user_id AND act.activity_date = e.d
GROUP BY 1, 2
