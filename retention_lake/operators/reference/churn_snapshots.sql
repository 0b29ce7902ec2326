-- Features of recently active users at every month end, and whether they have no active day in the next 31 days.
WITH t AS (SELECT last_day(x)::DATE AS t FROM (SELECT unnest(generate_series(DATE '2023-09-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS x)),
     l AS (SELECT DISTINCT * FROM daily_activity WHERE user_id IS NOT NULL),
     a AS (SELECT DISTINCT user_id, activity_date AS d FROM l WHERE lessons_completed > 0),
     i AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS island FROM a),
     s AS (SELECT user_id, d, row_number() OVER (PARTITION BY user_id, island ORDER BY d) AS streak FROM i),
     b AS (SELECT t, user_id, min(t - d) AS ago, max(CASE WHEN d = t THEN streak ELSE 0 END) AS streak,
                  count(*) FILTER (WHERE d > t - 7) AS a7, count(*) FILTER (WHERE d > t - 30) AS a30
           FROM t JOIN s ON d BETWEEN t - 30 AND t GROUP BY t, user_id),
     x AS (SELECT t, user_id, sum(lessons_completed) AS lessons, sum(xp_gained) AS xp FROM t JOIN l ON activity_date BETWEEN t - 29 AND t GROUP BY t, user_id),
     e AS (SELECT t, user_id, count(*) AS n FROM t JOIN (SELECT DISTINCT * FROM sessions) ON session_start::DATE BETWEEN t - 29 AND t GROUP BY t, user_id),
     n AS (SELECT t, user_id, count(*) AS n, count(*) FILTER (WHERE opened) AS o
           FROM t JOIN (SELECT DISTINCT * FROM notifications) ON sent_date::DATE BETWEEN t - 29 AND t GROUP BY t, user_id),
     f AS (SELECT DISTINCT t, user_id FROM t JOIN a ON d BETWEEN t + 1 AND t + 31),
     u AS (SELECT user_id, min(signup_date) AS signup FROM users GROUP BY user_id)
SELECT b.t AS snapshot_date, b.user_id, CAST(b.t - signup AS INTEGER) AS tenure_days, CAST(ago AS INTEGER) AS days_since_active, CAST(streak AS INTEGER) AS streak,
       a7 AS active_days_7, a30 AS active_days_30, CAST(coalesce(lessons, 0) AS BIGINT) AS lessons_30, CAST(coalesce(xp, 0) AS BIGINT) AS xp_30,
       coalesce(e.n, 0) AS sessions_30, coalesce(n.n, 0) AS notifications_30, coalesce(o, 0) AS opened_30, f.user_id IS NULL AS churned_next
FROM b LEFT JOIN x USING (t, user_id) LEFT JOIN e USING (t, user_id) LEFT JOIN n USING (t, user_id) LEFT JOIN f USING (t, user_id) LEFT JOIN u USING (user_id)
