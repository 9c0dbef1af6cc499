WITH offsets AS (
    SELECT 'days_employed' AS attribute, CAST(days_employed AS DOUBLE) AS x, 10 AS bins FROM {{stacked_applications}}
    UNION ALL SELECT 'days_first_drawing',
    nullif(if(isfinite(days_first_drawing), days_first_drawing, NULL), 365243), 10 FROM previous_application
)
SELECT * FROM {{equal_width_bins offsets}}
