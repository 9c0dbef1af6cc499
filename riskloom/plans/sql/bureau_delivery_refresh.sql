WITH delivered AS (
    SELECT * EXCLUDE (file_name, line_no, problem) FROM {{csv_ingest}}
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY file_name DESC, line_no DESC) = 1
),
bureau AS MATERIALIZED (
    SELECT * FROM main.bureau ANTI JOIN delivered USING (sk_id_bureau)
    UNION ALL BY NAME SELECT * FROM delivered
)
SELECT is_train, sk_id_curr, feature, value, coalesce(loans, 0) AS delivered_loans
FROM {{bureau_features}} LEFT JOIN (SELECT sk_id_curr, count(*) AS loans FROM delivered GROUP BY ALL) USING (sk_id_curr)
