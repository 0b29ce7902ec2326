-- Upper-cased device types of users, then unseen ones of users_next, numbered in binary order.
WITH r1 AS (SELECT DISTINCT upper(device_type) AS device_type FROM users WHERE device_type IS NOT NULL),
     r2 AS (SELECT DISTINCT upper(device_type) AS device_type FROM users_next WHERE device_type IS NOT NULL
            AND upper(device_type) NOT IN (SELECT device_type FROM r1)),
     n1 AS (SELECT row_number() OVER (ORDER BY device_type COLLATE "C") AS device_sk, device_type FROM r1)
SELECT device_sk, device_type FROM n1
UNION ALL
SELECT (SELECT count(*) FROM n1) + row_number() OVER (ORDER BY device_type COLLATE "C"), device_type FROM r2
