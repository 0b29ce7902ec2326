-- Pearson correlation of notifications with a channel and the churn flag.
WITH n AS (SELECT user_id, count(*) AS c FROM (SELECT DISTINCT * FROM notifications)
           WHERE channel IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id),
     e AS (SELECT CAST(coalesce(n.c, 0) AS DOUBLE) AS x, CAST(CAST(l.churn_flag AS INTEGER) AS DOUBLE) AS y
           FROM churn_labels l LEFT JOIN n USING (user_id)
           WHERE l.user_id IN (SELECT user_id FROM users) AND l.churn_flag IS NOT NULL)
SELECT count(*) AS n, CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r FROM e
