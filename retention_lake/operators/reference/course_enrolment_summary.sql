-- Enrolments, learners and mean XP per course with both language names.
WITH e AS (SELECT course_id, count(*) AS enrolments, count(DISTINCT user_id) AS learners, avg(total_xp) AS avg_total_xp
           FROM user_courses GROUP BY course_id)
SELECT c.course_id, t.language_name AS target_language, b.language_name AS base_language,
       coalesce(e.enrolments, 0) AS enrolments, coalesce(e.learners, 0) AS learners, e.avg_total_xp
FROM courses c LEFT JOIN languages t ON t.language_id = c.target_language_id
     LEFT JOIN languages b ON b.language_id = c.base_language_id LEFT JOIN e ON e.course_id = c.course_id
