-- First 100 (target, base) pairs of different languages, bases among languages 1-6.
WITH ids AS (SELECT DISTINCT language_id FROM languages WHERE language_id IS NOT NULL),
     p AS (SELECT t.language_id AS target_language_id, b.language_id AS base_language_id
           FROM ids t JOIN ids b ON t.language_id <> b.language_id WHERE b.language_id BETWEEN 1 AND 6)
SELECT row_number() OVER (ORDER BY target_language_id, base_language_id) AS course_id, target_language_id, base_language_id
FROM p ORDER BY target_language_id, base_language_id LIMIT 100
