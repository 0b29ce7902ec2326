-- Monthly active and retained users for each of the 16 sets of filters.
WITH a AS (SELECT DISTINCT activity_id, user_id, activity_date AS d, lessons_completed AS l FROM daily_activity WHERE user_id IS NOT NULL AND activity_date <= DATE '2025-08-31'),
     m AS (SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, count(DISTINCT d) FILTER (WHERE l > 0) AS days, sum(l) AS lessons FROM a GROUP BY ALL HAVING days > 0),
     t AS (SELECT user_id, CASE WHEN count(DISTINCT substring(country, 1, 49)) = 1 THEN any_value(substring(country, 1, 49)) END AS country,
                  CASE WHEN count(DISTINCT upper(device_type)) = 1 THEN any_value(upper(device_type)) END AS device_type,
                  CASE WHEN count(DISTINCT learning_motivation) = 1 THEN any_value(learning_motivation) END AS learning_motivation,
                  CASE WHEN count(DISTINCT is_premium) = 1 THEN any_value(is_premium) END AS is_premium FROM users GROUP BY user_id),
     r AS (SELECT m.*, n.user_id IS NOT NULL AS retained, t.* EXCLUDE (user_id) FROM m LEFT JOIN t ON t.user_id = m.user_id
           LEFT JOIN m n ON n.user_id = m.user_id AND n.month = m.month + INTERVAL 1 MONTH)
SELECT month, CAST(15 - grouping(is_premium, learning_motivation, device_type, country) AS INTEGER) AS filters, country, device_type, learning_motivation, is_premium,
       count(*) AS active_users, CASE WHEN month < DATE '2025-08-01' THEN count(*) FILTER (WHERE retained) END AS retained_users,
       CAST(sum(days) AS BIGINT) AS active_days, CAST(sum(lessons) AS BIGINT) AS lessons
FROM r GROUP BY month, CUBE (country, device_type, learning_motivation, is_premium)
