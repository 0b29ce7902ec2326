-- New, retained, returned and lost users per month up to 2025-08.
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', activity_date)::DATE AS month FROM daily_activity
           WHERE user_id IS NOT NULL AND lessons_completed > 0 AND activity_date <= DATE '2025-08-31'),
     c AS (SELECT unnest(generate_series((SELECT min(month) FROM m), DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT c.month,
       (SELECT count(*) FROM m WHERE m.month = c.month) AS active_users,
       (SELECT count(*) FROM (SELECT user_id, min(month) AS f FROM m GROUP BY user_id) WHERE f = c.month) AS new_users,
       (SELECT count(*) FROM m JOIN m p USING (user_id) WHERE m.month = c.month AND p.month = c.month - INTERVAL 1 MONTH) AS retained_users,
       (SELECT count(*) FROM m WHERE m.month = c.month AND EXISTS (SELECT 1 FROM m p WHERE p.user_id = m.user_id AND p.month < m.month)
          AND NOT EXISTS (SELECT 1 FROM m p WHERE p.user_id = m.user_id AND p.month = m.month - INTERVAL 1 MONTH)) AS returned_users,
       (SELECT count(*) FROM m p WHERE p.month = c.month - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.month = c.month)) AS lost_users
FROM c
