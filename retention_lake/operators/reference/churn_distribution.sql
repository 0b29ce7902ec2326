-- Label rows per churn flag and their share of all label rows.
SELECT churn_flag, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM churn_labels GROUP BY churn_flag
