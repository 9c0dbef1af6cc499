SELECT target, count(*) AS row_count, count(*) / (SELECT count(*) FROM application_train) AS share
FROM application_train GROUP BY target
