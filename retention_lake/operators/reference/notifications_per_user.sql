-- Notifications per user over distinct rows, most notified first.
SELECT user_id, count(*) AS notifications FROM (SELECT DISTINCT * FROM notifications)
WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY notifications DESC, user_id
