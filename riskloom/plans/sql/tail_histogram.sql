WITH offsets AS (
    SELECT 'tail' AS attribute, CAST(days_employed AS DOUBLE) AS x, 10 AS bins
    FROM {{stacked_applications}} WHERE days_employed > 35600
)
SELECT * EXCLUDE attribute FROM {{equal_width_bins offsets}}
