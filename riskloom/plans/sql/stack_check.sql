WITH declared AS (
    SELECT 1 AS is_train, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL SELECT 0, column_name, column_type FROM (DESCRIBE application_test)
),
unmatched AS (
    SELECT min(is_train) AS is_train FROM declared WHERE column_name <> 'target'
    GROUP BY column_name, column_type HAVING count(*) = 1
),
sizes AS (
    SELECT 1 AS is_train, count(*) AS source_rows, count(target) AS labelled_rows FROM application_train
    UNION ALL SELECT 0, count(*), 0 FROM application_test
)
SELECT is_train, source_rows, source_rows AS stacked_rows, labelled_rows,
       (SELECT count(*) FROM application_train JOIN application_test USING (sk_id_curr)) AS shared_ids,
       (SELECT CAST(count(*) AS INT) FROM unmatched WHERE unmatched.is_train = sizes.is_train) AS unmatched_columns
FROM sizes
