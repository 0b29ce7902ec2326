-- Rows breaking each not-null, length and age-range rule of the source schema.
SELECT 'languages' AS table_name, 'language_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE language_name IS NULL) AS violations FROM languages
UNION ALL SELECT 'users', 'signup_date', 'not_null', count(*) FILTER (WHERE signup_date IS NULL) FROM users
UNION ALL SELECT 'user_courses', 'start_date', 'not_null', count(*) FILTER (WHERE start_date IS NULL) FROM user_courses
UNION ALL SELECT 'daily_activity', 'activity_date', 'not_null', count(*) FILTER (WHERE activity_date IS NULL) FROM daily_activity
UNION ALL SELECT 'sessions', 'session_start', 'not_null', count(*) FILTER (WHERE session_start IS NULL) FROM sessions
UNION ALL SELECT 'notifications', 'sent_date', 'not_null', count(*) FILTER (WHERE sent_date IS NULL) FROM notifications
UNION ALL SELECT 'languages', 'language_name', 'max_length', count(*) FILTER (WHERE length(language_name) > 50) FROM languages
UNION ALL SELECT 'languages', 'script_type', 'max_length', count(*) FILTER (WHERE length(script_type) > 20) FROM languages
UNION ALL SELECT 'users', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 20) FROM users
UNION ALL SELECT 'users', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 50) FROM users
UNION ALL SELECT 'users', 'device_type', 'max_length', count(*) FILTER (WHERE length(device_type) > 20) FROM users
UNION ALL SELECT 'users', 'referral_source', 'max_length', count(*) FILTER (WHERE length(referral_source) > 50) FROM users
UNION ALL SELECT 'users', 'learning_motivation', 'max_length', count(*) FILTER (WHERE length(learning_motivation) > 50) FROM users
UNION ALL SELECT 'sessions', 'skill_practiced', 'max_length', count(*) FILTER (WHERE length(skill_practiced) > 50) FROM sessions
UNION ALL SELECT 'notifications', 'notification_type', 'max_length', count(*) FILTER (WHERE length(notification_type) > 50) FROM notifications
UNION ALL SELECT 'notifications', 'channel', 'max_length', count(*) FILTER (WHERE length(channel) > 20) FROM notifications
UNION ALL SELECT 'churn_labels', 'churn_reason_category', 'max_length', count(*) FILTER (WHERE length(churn_reason_category) > 50) FROM churn_labels
UNION ALL SELECT 'users', 'age', 'range', count(*) FILTER (WHERE age < 18 OR age > 100) FROM users
