-- One row per user per day from signup to 2025-08-31, idle days zero.
WITH u AS (SELECT user_id, max(signup_date) AS s FROM users GROUP BY user_id
           HAVING max(signup_date) IS NOT NULL AND max(signup_date) <= DATE '2025-08-31'),
     cal AS (SELECT user_id, CAST(unnest(generate_series(s, DATE '2025-08-31', INTERVAL 1 DAY)) AS DATE) AS activity_date FROM u),
     a AS (SELECT user_id, activity_date, sum(lessons_completed) AS l, sum(xp_gained) AS x, sum(time_spent_minutes) AS t
           FROM (SELECT DISTINCT * FROM daily_activity) WHERE user_id IS NOT NULL GROUP BY user_id, activity_date)
SELECT cal.user_id, cal.activity_date, CAST(coalesce(l, 0) AS BIGINT) AS lessons_completed,
       CAST(coalesce(x, 0) AS BIGINT) AS xp_gained, CAST(coalesce(t, 0) AS DOUBLE) AS time_spent_minutes
FROM cal LEFT JOIN a USING (user_id, activity_date)
