-- SHA-256 of the pipe-joined user attributes of every distinct user row.
SELECT user_id, sha256(concat_ws('|',
    coalesce(CAST(user_id AS VARCHAR), ''), coalesce(strftime(signup_date, '%Y-%m-%d'), ''),
    coalesce(CAST(age AS VARCHAR), ''), coalesce(gender, ''), coalesce(country, ''), coalesce(device_type, ''),
    coalesce(referral_source, ''), coalesce(learning_motivation, ''),
    coalesce(CAST(CAST(email_verified AS INTEGER) AS VARCHAR), ''),
    coalesce(CAST(CAST(is_premium AS INTEGER) AS VARCHAR), ''))) AS record_hash
FROM (SELECT DISTINCT * FROM users)
