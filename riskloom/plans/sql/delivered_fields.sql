-- The non-empty lines with their unquoted `fields`, and the same as `texts` with null for missing values.
-- Both are null for a line that misuses quotes.
SELECT *, list_transform(fields, lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f)) AS texts
FROM (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
           ) END AS fields
    FROM bureau_csv_lines WHERE line_text <> ''
)
