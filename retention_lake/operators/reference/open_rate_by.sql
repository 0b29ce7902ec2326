-- Share opened per channel and per notification type.
WITH d AS (SELECT DISTINCT * FROM notifications WHERE opened IS NOT NULL),
     s AS (SELECT 'channel' AS dimension, channel AS value, opened FROM d WHERE channel IS NOT NULL
           UNION ALL SELECT 'notification_type', notification_type, opened FROM d WHERE notification_type IS NOT NULL)
SELECT dimension, value, count(*) AS sends, avg(CAST(opened AS INTEGER)) AS open_rate FROM s GROUP BY dimension, value
