-- The 15 countries with the highest churn rate, ties by name.
WITH d AS (SELECT DISTINCT u.country, u.user_id, l.churn_flag
           FROM (SELECT DISTINCT * FROM users) u JOIN churn_labels l USING (user_id)
           WHERE l.churn_flag IS NOT NULL AND u.country IS NOT NULL),
     r AS (SELECT country, count(*) AS users, avg(CAST(churn_flag AS INTEGER)) AS churn_rate FROM d GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY churn_rate DESC, country COLLATE "C") AS INTEGER) AS rank, country, users, churn_rate
FROM r ORDER BY churn_rate DESC, country COLLATE "C" LIMIT 15
