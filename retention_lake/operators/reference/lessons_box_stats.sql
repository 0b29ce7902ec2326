-- Quartiles, whiskers and outliers of lessons a day, for churned and retained users.
WITH v AS (
    SELECT churn_flag, CAST(lessons_completed AS DOUBLE) AS x
    FROM daily_activity JOIN churn_labels USING (user_id)
    WHERE churn_flag IS NOT NULL AND lessons_completed IS NOT NULL
), q AS (
    SELECT churn_flag, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY churn_flag
), f AS (
    SELECT v.churn_flag, x, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM v JOIN q USING (churn_flag)
)
SELECT churn_flag, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE inside) AS whisker_low, max(x) FILTER (WHERE inside) AS whisker_high,
       count(*) FILTER (WHERE NOT inside) AS outliers
FROM f JOIN q USING (churn_flag) GROUP BY churn_flag
