SELECT table_name, attribute, count(*) AS row_count, count(*) FILTER (is_missing OR text = '') AS missing_count,
       min(number) AS min_value, max(number) AS max_value,
       CASE WHEN is_text THEN CAST(coalesce(sum(length(text)), 0) AS BIGINT) END AS text_length
FROM {{input_cells}} GROUP BY table_name, attribute, is_text
