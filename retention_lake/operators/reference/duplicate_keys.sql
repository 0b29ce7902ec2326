-- Key values on several rows, and how many of those rows differ.
SELECT 'languages' AS table_name, language_id AS key_value, count(*) AS row_count, count(DISTINCT r) AS distinct_rows
FROM languages AS r WHERE language_id IS NOT NULL GROUP BY language_id HAVING count(*) > 1
UNION ALL
SELECT 'courses', course_id, count(*), count(DISTINCT r)
FROM courses AS r WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'users', user_id, count(*), count(DISTINCT r)
FROM users AS r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'users_next', user_id, count(*), count(DISTINCT r)
FROM users_next AS r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'user_courses', user_course_id, count(*), count(DISTINCT r)
FROM user_courses AS r WHERE user_course_id IS NOT NULL GROUP BY user_course_id HAVING count(*) > 1
UNION ALL
SELECT 'daily_activity', activity_id, count(*), count(DISTINCT r)
FROM daily_activity AS r WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions', session_id, count(*), count(DISTINCT r)
FROM sessions AS r WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'notifications', notification_id, count(*), count(DISTINCT r)
FROM notifications AS r WHERE notification_id IS NOT NULL GROUP BY notification_id HAVING count(*) > 1
UNION ALL
SELECT 'churn_labels', user_id, count(*), count(DISTINCT r)
FROM churn_labels AS r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
