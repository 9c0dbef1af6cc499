SELECT source, attribute, count(*) AS row_count, count(*) FILTER (number = 365243) AS sentinel_count,
       count(*) - count(number) AS missing_before, missing_before + sentinel_count AS missing_after,
       100000 * missing_before < 59995 * row_count AS kept_before,
       100000 * missing_after < 59995 * row_count AS kept_after
FROM (
    SELECT 'applications' AS source, 'days_employed' AS attribute, days_employed AS number FROM {{stacked_applications}}
    UNION ALL
    SELECT 'previous_application', attribute, number FROM {{table_cells previous_application}}
    WHERE attribute LIKE '%days%'
)
GROUP BY source, attribute
