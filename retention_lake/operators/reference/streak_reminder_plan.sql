-- Users active on 2025-08-30 but neither active nor reminded on 2025-08-31, their streak and their channel.
WITH a AS (SELECT DISTINCT user_id, activity_date AS d FROM daily_activity WHERE user_id IS NOT NULL AND lessons_completed > 0),
     n AS (SELECT DISTINCT * FROM notifications WHERE sent_date < DATE '2025-09-01'),
     o AS (SELECT user_id, channel, count(*) AS c FROM n WHERE opened AND channel IS NOT NULL GROUP BY user_id, channel),
     f AS (SELECT user_id, channel FROM o QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY c DESC, channel) = 1),
     u AS (SELECT user_id FROM a WHERE d = DATE '2025-08-30' AND user_id NOT IN (SELECT user_id FROM a WHERE d = DATE '2025-08-31')
           AND user_id NOT IN (SELECT user_id FROM n WHERE user_id IS NOT NULL AND sent_date >= DATE '2025-08-31'
                               AND lower(trim(notification_type)) = 'streak reminder'))
SELECT user_id,
       (SELECT CAST(DATE '2025-08-30' - coalesce(max(g), DATE '1900-01-01') AS INTEGER) FROM
          (SELECT x.d - 1 AS g FROM a x WHERE x.user_id = u.user_id AND x.d <= DATE '2025-08-30'
           AND NOT EXISTS (SELECT 1 FROM a y WHERE y.user_id = x.user_id AND y.d = x.d - 1))) AS streak,
       coalesce(f.channel, (SELECT channel FROM o GROUP BY channel ORDER BY sum(c) DESC, channel LIMIT 1)) AS channel
FROM u LEFT JOIN f USING (user_id)
