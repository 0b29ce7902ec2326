-- Orphaned child rows and key values for the nine foreign keys.
SELECT 'courses' AS child_table, 'target_language_id' AS child_column, 'languages' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT target_language_id) AS orphan_values
FROM courses WHERE target_language_id IS NOT NULL AND target_language_id NOT IN (SELECT language_id FROM languages WHERE language_id IS NOT NULL)
UNION ALL SELECT 'courses', 'base_language_id', 'languages', count(*), count(DISTINCT base_language_id)
FROM courses WHERE base_language_id IS NOT NULL AND base_language_id NOT IN (SELECT language_id FROM languages WHERE language_id IS NOT NULL)
UNION ALL SELECT 'user_courses', 'course_id', 'courses', count(*), count(DISTINCT course_id)
FROM user_courses WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
UNION ALL SELECT 'sessions', 'user_course_id', 'user_courses', count(*), count(DISTINCT user_course_id)
FROM sessions WHERE user_course_id IS NOT NULL AND user_course_id NOT IN (SELECT user_course_id FROM user_courses WHERE user_course_id IS NOT NULL)
UNION ALL SELECT 'user_courses', 'user_id', 'users', count(*), count(DISTINCT user_id)
FROM user_courses WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'daily_activity', 'user_id', 'users', count(*), count(DISTINCT user_id)
FROM daily_activity WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'sessions', 'user_id', 'users', count(*), count(DISTINCT user_id)
FROM sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'notifications', 'user_id', 'users', count(*), count(DISTINCT user_id)
FROM notifications WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'churn_labels', 'user_id', 'users', count(*), count(DISTINCT user_id)
FROM churn_labels WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
