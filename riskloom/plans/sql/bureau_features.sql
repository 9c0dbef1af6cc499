WITH loans AS (
    SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_bureau)
    FROM bureau LEFT JOIN {{status_by_loan}} USING (sk_id_bureau)
),
block AS MATERIALIZED (
    SELECT owner, 'bureau_' || feature AS feature, value FROM {{standard_rollup loans}}
    UNION ALL SELECT sk_id_curr, 'bureau_sk_id_bureau', count(*) FROM bureau GROUP BY sk_id_curr
    UNION ALL SELECT * FROM {{bureau_segment_features}}
)
SELECT * FROM {{per_application block}}
