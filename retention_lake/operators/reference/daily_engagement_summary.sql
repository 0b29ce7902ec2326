-- App-wide engagement per calendar day.
WITH a AS (SELECT DISTINCT * FROM daily_activity),
     au AS (SELECT activity_date AS day, count(DISTINCT user_id) AS active_users FROM a
            WHERE user_id IS NOT NULL AND lessons_completed > 0 GROUP BY 1),
     tot AS (SELECT activity_date AS day, sum(lessons_completed) AS lessons, sum(xp_gained) AS xp FROM a GROUP BY 1),
     s AS (SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions FROM (SELECT DISTINCT * FROM sessions) GROUP BY 1),
     n AS (SELECT CAST(sent_date AS DATE) AS day, count(*) AS notifications, count(*) FILTER (WHERE opened) AS opened,
                  count(*) FILTER (WHERE clicked) AS clicked FROM (SELECT DISTINCT * FROM notifications) GROUP BY 1),
     days AS (SELECT day FROM tot UNION SELECT day FROM s UNION SELECT day FROM n)
SELECT days.day, coalesce(active_users, 0) AS active_users, CAST(coalesce(lessons, 0) AS BIGINT) AS lessons,
       CAST(coalesce(xp, 0) AS BIGINT) AS xp, coalesce(sessions, 0) AS sessions,
       coalesce(notifications, 0) AS notifications, coalesce(opened, 0) AS opened, coalesce(clicked, 0) AS clicked
FROM days LEFT JOIN au USING (day) LEFT JOIN tot USING (day) LEFT JOIN s USING (day) LEFT JOIN n USING (day)
WHERE days.day IS NOT NULL
