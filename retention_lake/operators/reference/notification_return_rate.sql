-- Wait from each notification to the same user's next session, by channel, type and whether opened.
WITH n AS (SELECT DISTINCT * FROM notifications), s AS (SELECT DISTINCT user_id, session_start FROM sessions WHERE user_id IS NOT NULL),
     w AS (SELECT n.*, date_diff('microsecond', n.sent_date, s.session_start) / 6e7 AS wait
           FROM n ASOF LEFT JOIN s ON n.user_id = s.user_id AND s.session_start >= n.sent_date),
     d AS (SELECT 'channel' AS dimension, channel AS value, wait FROM w
           UNION ALL SELECT 'notification_type', notification_type, wait FROM w
           UNION ALL SELECT 'opened', opened::VARCHAR, wait FROM w)
SELECT dimension, value, count(*) AS sends, count(*) FILTER (WHERE wait <= 1440) AS returned_24h,
       count(*) FILTER (WHERE wait <= 1440) / count(*) AS return_rate_24h, median(wait) AS median_wait_minutes
FROM d WHERE value IS NOT NULL GROUP BY dimension, value
