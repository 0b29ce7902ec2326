-- Labelled users with the count of their notifications that have a channel.
WITH n AS (SELECT user_id, count(*) AS c FROM (SELECT DISTINCT * FROM notifications)
           WHERE channel IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
SELECT l.user_id, l.churn_flag, l.retention_days, coalesce(n.c, 0) AS notifications
FROM churn_labels l LEFT JOIN n USING (user_id) WHERE l.user_id IN (SELECT user_id FROM users)
