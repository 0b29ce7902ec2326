-- Labelled users split at the exact median notification count.
WITH n AS (SELECT user_id, count(*) AS c FROM (SELECT DISTINCT * FROM notifications)
           WHERE channel IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id),
     e AS (SELECT l.user_id, coalesce(n.c, 0) AS notifications FROM churn_labels l LEFT JOIN n USING (user_id)
           WHERE l.user_id IN (SELECT user_id FROM users)),
     m AS (SELECT quantile_cont(notifications, 0.5) AS median FROM e)
SELECT e.user_id, e.notifications, m.median, CASE WHEN e.notifications > m.median THEN 'high' ELSE 'low' END AS exposure_group
FROM e, m
