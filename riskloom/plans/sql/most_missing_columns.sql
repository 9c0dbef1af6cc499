WITH counts AS (
    SELECT source, attribute, count(*) AS row_count, count(*) FILTER (is_missing) AS total
    FROM (
        SELECT 'applications' AS source, attribute, is_missing FROM {{application_cells}}
        UNION ALL SELECT 'applications', 'sk_id_curr', sk_id_curr IS NULL FROM {{stacked_applications}}
        UNION ALL SELECT 'bureau', attribute, is_missing FROM {{table_cells bureau}}
    )
    GROUP BY ALL
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY total DESC, attribute) AS INT) AS position,
       attribute, total, fraction
FROM {{with_fraction counts}} QUALIFY position <= 5
