-- Sessions per course: by their own enrolment if it is the user's, else by the user's first one.
WITH s AS (SELECT DISTINCT session_id, user_id, user_course_id, session_start, session_end FROM sessions),
     f AS (SELECT user_id, min(user_course_id) AS first FROM user_courses WHERE user_id IS NOT NULL GROUP BY user_id),
     l AS (SELECT s.*, own.user_course_id IS NOT NULL AS sound, f.first,
                  coalesce(own.user_course_id, f.first) AS enrolment
           FROM s LEFT JOIN (SELECT DISTINCT user_course_id, user_id FROM user_courses) own
                  ON own.user_course_id = s.user_course_id AND own.user_id = s.user_id
           LEFT JOIN f ON f.user_id = s.user_id),
     m AS (SELECT l.*, c.course_id FROM l LEFT JOIN user_courses e ON e.user_course_id = l.enrolment LEFT JOIN courses c ON c.course_id = e.course_id),
     k AS (SELECT course_id FROM courses UNION ALL SELECT NULL)
SELECT k.course_id, count(session_id) AS sessions, count(*) FILTER (WHERE NOT sound AND first IS NOT NULL) AS mended, count(DISTINCT user_id) AS learners,
       coalesce(sum(epoch_us(session_end) - epoch_us(session_start)) FILTER (WHERE session_end >= session_start), 0) / 6e7 AS minutes
FROM k LEFT JOIN m ON m.course_id IS NOT DISTINCT FROM k.course_id GROUP BY k.course_id
