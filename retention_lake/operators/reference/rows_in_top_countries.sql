-- Churn demographics of users from the 15 highest-churn countries.
WITH demo AS (SELECT u.user_id, u.country, u.learning_motivation, l.churn_flag
              FROM (SELECT DISTINCT * FROM users) u JOIN churn_labels l USING (user_id)),
     d AS (SELECT DISTINCT country, user_id, churn_flag FROM demo WHERE churn_flag IS NOT NULL AND country IS NOT NULL),
     r AS (SELECT country, avg(CAST(churn_flag AS INTEGER)) AS churn_rate FROM d GROUP BY country),
     t AS (SELECT country FROM r ORDER BY churn_rate DESC, country COLLATE "C" LIMIT 15)
SELECT user_id, country, learning_motivation, churn_flag FROM demo WHERE country IN (SELECT country FROM t)
