-- Notification types exactly as stored, numbered in binary order.
SELECT row_number() OVER (ORDER BY notification_type COLLATE "C") AS notification_type_sk, notification_type
FROM (SELECT DISTINCT notification_type FROM notifications WHERE notification_type IS NOT NULL)
