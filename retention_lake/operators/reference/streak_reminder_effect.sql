-- Streak days at risk and kept, with and without a reminder, by streak length; streak 0 covers all.
WITH a AS (SELECT DISTINCT user_id, activity_date AS d FROM daily_activity WHERE user_id IS NOT NULL AND lessons_completed > 0),
     g AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS island FROM a),
     k AS (SELECT user_id, d + 1 AS d, CAST(row_number() OVER (PARTITION BY user_id, island ORDER BY d) AS INTEGER) AS streak FROM g WHERE d < DATE '2025-08-31'),
     n AS (SELECT DISTINCT user_id, CAST(sent_date AS DATE) AS d FROM notifications WHERE lower(trim(notification_type)) = 'streak reminder'),
     s AS (SELECT streak, count(n.d) AS reminded_days, count(*) FILTER (WHERE n.d IS NOT NULL AND a.d IS NOT NULL) AS reminded_kept,
                  count(*) FILTER (WHERE n.d IS NULL) AS other_days, count(*) FILTER (WHERE n.d IS NULL AND a.d IS NOT NULL) AS other_kept
           FROM k LEFT JOIN a ON a.user_id = k.user_id AND a.d = k.d LEFT JOIN n ON n.user_id = k.user_id AND n.d = k.d GROUP BY streak),
     u AS (SELECT *, CASE WHEN reminded_days > 0 AND other_days > 0 THEN reminded_kept / reminded_days - other_kept / other_days END AS uplift FROM s)
SELECT * FROM u
UNION ALL SELECT 0, coalesce(sum(reminded_days), 0)::BIGINT, coalesce(sum(reminded_kept), 0)::BIGINT, coalesce(sum(other_days), 0)::BIGINT, coalesce(sum(other_kept), 0)::BIGINT,
                 sum(uplift * reminded_days) / sum(reminded_days) FILTER (WHERE uplift IS NOT NULL) FROM u
