-- Session length in minutes and accuracy bounded to 50-100.
SELECT session_id, user_id, (epoch_us(session_end) - epoch_us(session_start)) / 60000000.0 AS session_minutes,
       CASE WHEN accuracy_percentage IS NULL THEN NULL ELSE least(greatest(accuracy_percentage, 50), 100) END AS accuracy_clamped
FROM (SELECT DISTINCT * FROM sessions)
