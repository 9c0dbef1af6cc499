SELECT table_name, count(*) // count(DISTINCT attribute) AS row_count,
       CAST(count(DISTINCT attribute) AS INT) AS column_count,
       CAST(count(DISTINCT attribute) FILTER (NOT is_text) AS INT) AS numeric_columns,
       CAST(count(DISTINCT attribute) FILTER (is_text) AS INT) AS text_columns
FROM {{input_cells}} GROUP BY table_name
