WITH forms AS (SELECT 0 AS owner, * FROM application_train),
levels AS (
    SELECT attribute, level, count(*) OVER (PARTITION BY attribute) AS level_count,
           row_number() OVER (PARTITION BY attribute ORDER BY level) - 1 AS code
    FROM (SELECT DISTINCT attribute, coalesce(text, 'MISSING') AS level FROM {{dense_cells forms}} WHERE is_text)
),
compared AS (
    SELECT *, coalesce(text, 'MISSING') = level AS matches
    FROM {{application_cells}} JOIN levels USING (attribute) WHERE is_train = 0
)
SELECT sk_id_curr, attribute AS feature, CAST(max(code) FILTER (matches) AS INT) AS value
FROM compared WHERE level_count <= 2 GROUP BY sk_id_curr, attribute
UNION ALL
SELECT sk_id_curr, attribute || '_' || level, CAST(matches AS INT) FROM compared WHERE level_count > 2
