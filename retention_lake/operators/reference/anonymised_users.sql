-- Traits of users with rare countries, age bands and genders hidden in turn, until ten users share each combination.
WITH b AS (SELECT *, CAST(floor(least(greatest(age, 18), 100) / 10) * 10 AS INTEGER) AS band FROM users WHERE age IS NOT NULL UNION ALL SELECT *, NULL FROM users WHERE age IS NULL),
     t0 AS (SELECT user_id, CASE WHEN count(DISTINCT country) = 1 THEN any_value(country) END AS c, CASE WHEN count(DISTINCT band) = 1 THEN any_value(band) END AS a,
                   CASE WHEN count(DISTINCT gender) = 1 THEN any_value(gender) END AS g FROM b GROUP BY user_id),
     t1 AS (SELECT user_id, CASE WHEN count(*) OVER (PARTITION BY c, a, g) >= 10 THEN c END AS c, a, g FROM t0),
     t2 AS (SELECT user_id, c, CASE WHEN count(*) OVER (PARTITION BY c, a, g) >= 10 THEN a END AS a, g FROM t1),
     t3 AS (SELECT user_id, c, a, CASE WHEN count(*) OVER (PARTITION BY c, a, g) >= 10 THEN g END AS g FROM t2),
     t4 AS (SELECT * FROM t3 QUALIFY count(*) OVER (PARTITION BY c, a, g) >= 10)
SELECT c AS country, a AS age_band, g AS gender, churn_flag, CAST(floor(retention_days / 30) AS INTEGER) AS retention_months
FROM t4 LEFT JOIN (SELECT DISTINCT user_id, churn_flag, retention_days FROM churn_labels) l USING (user_id)
