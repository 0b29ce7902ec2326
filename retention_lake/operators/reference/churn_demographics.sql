-- Distinct user rows joined to their churn labels.
SELECT u.user_id, u.signup_date, u.age, u.gender, u.country, u.device_type, u.learning_motivation,
       u.is_premium, l.churn_flag, l.retention_days
FROM (SELECT DISTINCT * FROM users) u JOIN churn_labels l USING (user_id)
