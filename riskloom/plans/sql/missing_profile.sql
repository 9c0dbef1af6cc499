WITH counts AS (
    SELECT table_name, attribute, count(*) AS row_count, count(*) FILTER (is_missing) AS total
    FROM {{input_cells}} GROUP BY ALL
)
SELECT table_name, attribute, total, fraction FROM {{with_fraction counts}}
