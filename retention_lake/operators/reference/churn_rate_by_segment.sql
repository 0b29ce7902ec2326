-- Churn rate per gender, per motivation and per country.
WITH d AS (SELECT u.*, l.churn_flag FROM (SELECT DISTINCT * FROM users) u JOIN churn_labels l USING (user_id)
           WHERE l.churn_flag IS NOT NULL),
     p AS (SELECT DISTINCT 'gender' AS dimension, gender AS value, user_id, churn_flag FROM d WHERE gender IS NOT NULL
           UNION ALL SELECT DISTINCT 'learning_motivation', learning_motivation, user_id, churn_flag FROM d WHERE learning_motivation IS NOT NULL
           UNION ALL SELECT DISTINCT 'country', country, user_id, churn_flag FROM d WHERE country IS NOT NULL)
SELECT dimension, value, count(*) AS users, avg(CAST(churn_flag AS INTEGER)) AS churn_rate
FROM p GROUP BY dimension, value
