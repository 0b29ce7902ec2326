-- Course dimension with both language keys resolved through the language dimension.
WITH l AS (SELECT row_number() OVER (ORDER BY language_id) AS language_sk, language_id FROM (SELECT DISTINCT language_id FROM languages))
SELECT row_number() OVER (ORDER BY c.course_id) AS course_sk, c.course_id, t.language_sk AS target_language_sk,
       b.language_sk AS base_language_sk, c.difficulty_level, c.total_lessons, c.avg_completion_time_days, c.created_date
FROM (SELECT DISTINCT * FROM courses) c LEFT JOIN l t ON t.language_id = c.target_language_id
     LEFT JOIN l b ON b.language_id = c.base_language_id
