-- Kaplan-Meier estimate per premium flag and day of churn.
WITH p AS (SELECT user_id, bool_or(is_premium) AS is_premium FROM users GROUP BY user_id),
     l AS (SELECT is_premium, retention_days AS day, churn_flag FROM churn_labels JOIN p USING (user_id)
           WHERE churn_flag IS NOT NULL AND retention_days >= 0 AND is_premium IS NOT NULL),
     d AS (SELECT is_premium, day, count(*) AS churned FROM l WHERE churn_flag GROUP BY is_premium, day),
     r AS (SELECT d.*, (SELECT count(*) FROM l WHERE l.is_premium = d.is_premium AND l.day >= d.day) AS at_risk FROM d)
SELECT a.is_premium, a.day, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival,
       CASE WHEN a.at_risk > a.churned THEN product(1 - b.churned / b.at_risk)
            * sqrt(sum(b.churned / nullif(b.at_risk::DOUBLE * (b.at_risk - b.churned), 0))) END AS std_error
FROM r a JOIN r b ON a.is_premium = b.is_premium AND b.day <= a.day
GROUP BY a.is_premium, a.day, a.at_risk, a.churned
