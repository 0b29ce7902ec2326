-- Calendar from 2020-01-01 to 2030-12-31; day_of_week counts Sunday as 1.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
