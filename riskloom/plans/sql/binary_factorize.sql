WITH texts AS (SELECT * FROM {{application_cells}} WHERE is_text),
codes AS (
    SELECT attribute, text AS level, min((1 - is_train, sk_id_curr)) AS first_seen,
           row_number() OVER (PARTITION BY attribute ORDER BY first_seen) - 1 AS code,
           row_number() OVER (PARTITION BY attribute, text IS NULL ORDER BY first_seen) - 1 AS present_code
    FROM texts GROUP BY attribute, text
    QUALIFY count(*) OVER (PARTITION BY attribute) <= 2
)
SELECT is_train, sk_id_curr, attribute, CAST(code AS INT) AS code,
       CAST(if(text IS NULL, -1, present_code) AS INT) AS code_null_apart
FROM texts JOIN codes USING (attribute) WHERE text IS NOT DISTINCT FROM level
