WITH delivered AS (SELECT * FROM {{delivered_fields}}),
headings AS (
    SELECT file_name, len(fields) AS width, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS column_name
    FROM delivered WHERE line_no = 1
),
entries AS (
    SELECT h.file_name, position, column_name, d.line_no, d.texts[position] AS t
    FROM headings AS h
    LEFT JOIN delivered AS d ON d.file_name = h.file_name AND d.line_no > 1 AND len(d.texts) <= h.width
)
SELECT file_name, CAST(position AS INT) AS position, column_name,
       CASE WHEN bool_and(TRY_CAST(t AS BIGINT) IS NOT NULL AND regexp_full_match(t, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN bool_and(t IS NULL OR regexp_full_match(t, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
                THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(line_no) - count(t) AS missing_count
FROM entries GROUP BY file_name, position, column_name
