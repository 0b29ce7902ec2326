-- Normal 95% interval of the churn rate per learning motivation.
WITH d AS (SELECT DISTINCT u.learning_motivation, u.user_id, l.churn_flag
           FROM (SELECT DISTINCT * FROM users) u JOIN churn_labels l USING (user_id)
           WHERE l.churn_flag IS NOT NULL AND u.learning_motivation IS NOT NULL),
     s AS (SELECT learning_motivation, count(*) AS n, avg(CAST(churn_flag AS INTEGER)) AS m,
                  stddev_samp(CAST(churn_flag AS INTEGER)) AS sd FROM d GROUP BY learning_motivation)
SELECT learning_motivation, n, m AS churn_rate,
       CASE WHEN n >= 2 THEN m - 1.959964 * sd / sqrt(n) END AS lower,
       CASE WHEN n >= 2 THEN m + 1.959964 * sd / sqrt(n) END AS upper
FROM s
