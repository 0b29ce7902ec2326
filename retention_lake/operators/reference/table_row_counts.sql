-- Row count of every source table, repeats included.
SELECT 'languages' AS table_name, count(*) AS row_count FROM languages
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'users_next', count(*) FROM users_next
UNION ALL SELECT 'user_courses', count(*) FROM user_courses
UNION ALL SELECT 'daily_activity', count(*) FROM daily_activity
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'notifications', count(*) FROM notifications
UNION ALL SELECT 'churn_labels', count(*) FROM churn_labels
