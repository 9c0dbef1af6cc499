SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS row_no, line_no, line_text
FROM bureau_csv_lines WHERE line_no > 1 AND line_text <> '' QUALIFY row_no <= 500
