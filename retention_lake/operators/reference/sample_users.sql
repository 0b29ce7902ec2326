-- The 1,000 users with the smallest MD5 of their id, with their rows in the large tables.
WITH s AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
    ORDER BY md5(CAST(user_id AS VARCHAR)) LIMIT 1000
)
SELECT user_id,
       (SELECT count(*) FROM daily_activity a WHERE a.user_id = s.user_id) AS activity_rows,
       (SELECT count(*) FROM sessions e WHERE e.user_id = s.user_id) AS session_rows,
       (SELECT count(*) FROM notifications n WHERE n.user_id = s.user_id) AS notification_rows
FROM s
