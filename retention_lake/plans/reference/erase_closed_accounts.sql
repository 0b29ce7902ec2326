-- Rows and users that leave each table with the accounts that users_next lacks.
WITH c AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_next WHERE user_id IS NOT NULL)),
     accepted AS (SELECT user_id FROM (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL) GROUP BY user_id HAVING count(*) = 1),
     accepted_next AS (SELECT user_id FROM (SELECT DISTINCT * FROM users_next WHERE user_id IS NOT NULL) GROUP BY user_id HAVING count(*) = 1),
     hashed AS (SELECT DISTINCT concat_ws('|', coalesce(signup_date::VARCHAR, ''), coalesce(age::VARCHAR, ''), coalesce(gender, ''), coalesce(country, ''), coalesce(device_type, ''),
                  coalesce(referral_source, ''), coalesce(learning_motivation, ''), coalesce(email_verified::VARCHAR, ''), coalesce(is_premium::VARCHAR, '')) AS h, user_id, later
                FROM (SELECT *, false AS later FROM users WHERE user_id IN (SELECT user_id FROM accepted)
                      UNION ALL SELECT *, true FROM users_next WHERE user_id IN (SELECT user_id FROM accepted_next))),
     versions AS (SELECT user_id, h FROM hashed GROUP BY user_id, h),
     t AS (SELECT 'users' AS table_name, user_id FROM users UNION ALL SELECT 'user_courses', user_id FROM user_courses
           UNION ALL SELECT 'daily_activity', user_id FROM daily_activity UNION ALL SELECT 'sessions', user_id FROM sessions
           UNION ALL SELECT 'notifications', user_id FROM notifications UNION ALL SELECT 'churn_labels', user_id FROM churn_labels
           UNION ALL SELECT 'dim_user', user_id FROM versions
           UNION ALL SELECT 'fact_daily_activity', user_id FROM (SELECT DISTINCT * FROM daily_activity)
           UNION ALL SELECT 'fact_session', user_id FROM (SELECT DISTINCT * FROM sessions)
           UNION ALL SELECT 'fact_notification', user_id FROM (SELECT DISTINCT * FROM notifications))
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) AS rows_erased,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM c)) AS rows_after,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM c)) AS users_erased
FROM t GROUP BY table_name
