-- Running count of consecutive active days per user and logged day.
WITH d AS (SELECT user_id, activity_date, coalesce(bool_or(lessons_completed > 0), false) AS active
           FROM daily_activity WHERE user_id IS NOT NULL GROUP BY user_id, activity_date),
     a AS (SELECT user_id, activity_date,
                  activity_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY activity_date) AS INTEGER) AS island
           FROM d WHERE active),
     s AS (SELECT user_id, activity_date, row_number() OVER (PARTITION BY user_id, island ORDER BY activity_date) AS streak FROM a)
SELECT d.user_id, d.activity_date, CAST(coalesce(s.streak, 0) AS INTEGER) AS streak
FROM d LEFT JOIN s USING (user_id, activity_date)
