-- The dense columns of a table as numbers, with null text as the level MISSING.
WITH dense AS MATERIALIZED (SELECT *, coalesce(text, 'MISSING') AS filled FROM {{dense_cells $input}}),
levels AS (
    SELECT attribute, filled AS level, count(*) OVER (PARTITION BY attribute) AS level_count,
           row_number() OVER (PARTITION BY attribute ORDER BY filled) - 1 AS code
    FROM dense WHERE is_text GROUP BY attribute, filled
)
SELECT owner, attribute AS feature, number AS value, false AS is_encoded FROM dense WHERE NOT is_text
UNION ALL
SELECT owner, attribute, code, true FROM dense JOIN levels USING (attribute) WHERE level_count <= 2 AND filled = level
UNION ALL
SELECT owner, attribute || '_' || level, CAST(filled = level AS INT), true
FROM dense JOIN levels USING (attribute) WHERE level_count > 2
