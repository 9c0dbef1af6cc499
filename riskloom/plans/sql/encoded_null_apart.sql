-- The dense columns of a table as numbers, with null text as the code -1 or the indicator `nan`.
WITH dense AS MATERIALIZED (SELECT * FROM {{dense_cells $input}}),
levels AS (
    SELECT attribute, text AS level, count(*) OVER (PARTITION BY attribute) AS level_count,
           if(text IS NULL, -1, row_number() OVER (PARTITION BY attribute ORDER BY text NULLS LAST) - 1) AS code
    FROM dense WHERE is_text GROUP BY attribute, text
),
indicators AS (SELECT DISTINCT attribute, unnest([coalesce(level, 'nan'), 'nan']) AS level FROM levels
    WHERE level_count > 2)
SELECT owner, attribute AS feature, number AS value FROM dense WHERE NOT is_text
UNION ALL
SELECT owner, attribute, code FROM dense JOIN levels USING (attribute)
WHERE level_count <= 2 AND text IS NOT DISTINCT FROM level
UNION ALL
SELECT owner, attribute || '_' || level, CAST(coalesce(text, 'nan') = level AS INT)
FROM dense JOIN indicators USING (attribute)
