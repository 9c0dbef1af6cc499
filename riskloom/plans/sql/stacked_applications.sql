SELECT 1 AS is_train, * FROM application_train
UNION ALL BY NAME
SELECT 0 AS is_train, * FROM application_test
