-- Engagement per month and learning motivation; a user keeps the attributes of the latest extract that has one row for it.
WITH a AS (SELECT user_id, any_value(learning_motivation) AS m, count(*) AS n FROM (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL) GROUP BY user_id),
     b AS (SELECT user_id, any_value(learning_motivation) AS m, count(*) AS n FROM (SELECT DISTINCT * FROM users_next WHERE user_id IS NOT NULL) GROUP BY user_id),
     u AS (SELECT user_id, CASE WHEN b.n = 1 THEN b.m ELSE a.m END AS motivation FROM (SELECT * FROM a WHERE n = 1) a FULL JOIN (SELECT * FROM b WHERE n = 1) b USING (user_id)),
     f AS (SELECT activity_date AS d, user_id, lessons_completed AS l, xp_gained AS x, 0 AS s, 0 AS n, 0 AS o FROM (SELECT DISTINCT * FROM daily_activity) WHERE user_id IS NOT NULL
           UNION ALL SELECT session_start::DATE, user_id, NULL, NULL, 1, 0, 0 FROM (SELECT DISTINCT * FROM sessions)
           UNION ALL SELECT sent_date::DATE, user_id, NULL, NULL, 0, 1, coalesce(opened, false)::INTEGER FROM (SELECT DISTINCT * FROM notifications))
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, motivation AS learning_motivation,
       count(DISTINCT u.user_id) FILTER (WHERE l > 0) AS active_users, CAST(coalesce(sum(l), 0) AS BIGINT) AS lessons, CAST(coalesce(sum(x), 0) AS BIGINT) AS xp,
       CAST(sum(s) AS BIGINT) AS sessions, CAST(sum(n) AS BIGINT) AS notifications, CAST(sum(o) AS BIGINT) AS opened
FROM f LEFT JOIN u ON f.user_id = u.user_id GROUP BY ALL
