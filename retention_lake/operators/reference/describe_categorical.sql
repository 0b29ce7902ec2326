-- Count, distinct values and the most frequent value of text and boolean columns.
WITH v AS (
    SELECT 'users' AS table_name, unnest([{'c': 'gender', 'v': gender}, {'c': 'country', 'v': country},
        {'c': 'device_type', 'v': device_type}, {'c': 'referral_source', 'v': referral_source},
        {'c': 'learning_motivation', 'v': learning_motivation}, {'c': 'email_verified', 'v': CAST(email_verified AS VARCHAR)},
        {'c': 'is_premium', 'v': CAST(is_premium AS VARCHAR)}], recursive := true) FROM users
    UNION ALL
    SELECT 'daily_activity', unnest([{'c': 'daily_goal_met', 'v': CAST(daily_goal_met AS VARCHAR)},
        {'c': 'premium_active', 'v': CAST(premium_active AS VARCHAR)}], recursive := true) FROM daily_activity
    UNION ALL
    SELECT 'churn_labels', unnest([{'c': 'churn_flag', 'v': CAST(churn_flag AS VARCHAR)},
        {'c': 'churn_reason_category', 'v': churn_reason_category}], recursive := true) FROM churn_labels
    UNION ALL
    SELECT 'notifications', unnest([{'c': 'notification_type', 'v': notification_type},
        {'c': 'opened', 'v': CAST(opened AS VARCHAR)}, {'c': 'clicked', 'v': CAST(clicked AS VARCHAR)},
        {'c': 'channel', 'v': channel}], recursive := true) FROM notifications
    UNION ALL
    SELECT 'sessions', 'skill_practiced', skill_practiced FROM sessions
), n AS (
    SELECT table_name, c, v, count(v) AS n FROM v GROUP BY table_name, c, v
)
SELECT table_name, c AS column_name, sum(n) AS count, count(v) AS "distinct",
       first(v ORDER BY n DESC, v) AS top, max(n) AS freq
FROM n GROUP BY table_name, c
