WITH earlier AS (SELECT * FROM {{cleaned_previous}}),
counts AS (
    SELECT attribute, count(*) AS row_count, count(*) FILTER (is_missing) AS total
    FROM {{table_cells earlier}} GROUP BY ALL
)
SELECT *, fraction < 60 AS kept FROM {{with_fraction counts}}
