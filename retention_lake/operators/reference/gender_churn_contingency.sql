-- Users per gender and churn flag.
WITH d AS (SELECT DISTINCT u.user_id, u.gender, l.churn_flag FROM users u JOIN churn_labels l USING (user_id)
           WHERE u.gender IS NOT NULL AND l.churn_flag IS NOT NULL)
SELECT gender, count(*) FILTER (WHERE NOT churn_flag) AS retained, count(*) FILTER (WHERE churn_flag) AS churned
FROM d GROUP BY gender
