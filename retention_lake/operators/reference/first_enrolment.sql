-- Each user's enrolment with the lowest user_course_id.
SELECT user_id, user_course_id, course_id, start_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY user_course_id) AS rn
      FROM user_courses WHERE user_id IS NOT NULL)
WHERE rn = 1
