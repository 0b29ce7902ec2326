-- Upper-cased device, country cut to 49 characters, age bounded to 18-100.
SELECT user_id, CAST(CASE WHEN age IS NULL THEN NULL ELSE least(greatest(age, 18), 100) END AS INTEGER) AS age,
       substring(country, 1, 49) AS country, upper(device_type) AS device_type FROM users
