SELECT file_name, count(*) FILTER (is_data AND problem IS NULL) AS loaded_rows, count(problem) AS rejected_lines,
       count(*) - count(is_data) AS skipped_lines, coalesce(sum(amt_credit_sum), 0) AS credit_total
FROM bureau_csv_lines LEFT JOIN (SELECT *, true AS is_data FROM {{csv_ingest}}) USING (file_name, line_no)
GROUP BY file_name
