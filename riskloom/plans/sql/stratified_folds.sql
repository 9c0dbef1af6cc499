SELECT sk_id_curr, target,
       CAST(5 * (row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) - 1)
            // count(*) OVER (PARTITION BY target) AS INT) AS fold
FROM application_train
