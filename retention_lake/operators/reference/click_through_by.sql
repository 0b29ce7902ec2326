-- Clicks per send and per open, per channel and per notification type.
WITH d AS (SELECT DISTINCT * FROM notifications),
     s AS (SELECT 'channel' AS dimension, channel AS value, opened, clicked FROM d WHERE channel IS NOT NULL
           UNION ALL SELECT 'notification_type', notification_type, opened, clicked FROM d WHERE notification_type IS NOT NULL),
     g AS (SELECT dimension, value, count(*) AS sends, count(*) FILTER (WHERE opened) AS opens,
                  count(*) FILTER (WHERE clicked) AS clicks FROM s GROUP BY dimension, value)
SELECT dimension, value, sends, opens, clicks, clicks / sends AS clicks_per_send,
       CASE WHEN opens > 0 THEN clicks / opens END AS clicks_per_open FROM g
