-- Mean retention of premium users over other users, minus 1.
WITH r AS (SELECT DISTINCT u.user_id, u.is_premium, l.retention_days FROM users u JOIN churn_labels l USING (user_id)
           WHERE u.is_premium IS NOT NULL AND l.retention_days IS NOT NULL),
     s AS (SELECT count(*) FILTER (WHERE is_premium) AS premium_users, count(*) FILTER (WHERE NOT is_premium) AS other_users,
                  avg(retention_days) FILTER (WHERE is_premium) AS premium_mean,
                  avg(retention_days) FILTER (WHERE NOT is_premium) AS other_mean FROM r)
SELECT premium_users, other_users, premium_mean, other_mean,
       CASE WHEN other_mean <> 0 THEN premium_mean / other_mean - 1 END AS lift FROM s
