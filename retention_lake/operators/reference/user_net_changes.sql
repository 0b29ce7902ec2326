-- Net change per user between two full user extracts.
WITH b AS (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL),
     a AS (SELECT DISTINCT * FROM users_next WHERE user_id IS NOT NULL),
     diff AS (SELECT user_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
              UNION SELECT user_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
SELECT user_id, CASE WHEN user_id NOT IN (SELECT user_id FROM b) THEN 'insert'
                     WHEN user_id NOT IN (SELECT user_id FROM a) THEN 'delete' ELSE 'update' END AS change_type
FROM diff
