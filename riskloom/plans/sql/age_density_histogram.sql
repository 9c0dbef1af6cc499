WITH ages AS (SELECT CAST(days_birth AS DOUBLE) AS x FROM application_train WHERE days_birth IS NOT NULL),
choice AS (
    SELECT 2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / cbrt(count(*)) AS h,
           CAST(least(50, if(h = 0, floor(sqrt(count(*))), ceil((max(x) - min(x)) / h))) AS INT) AS bins
    FROM ages
),
binned AS (SELECT 'age' AS attribute, x, (SELECT bins FROM choice) AS bins FROM ages)
SELECT * EXCLUDE attribute, row_count / (sum(row_count) OVER () * (upper - lower)) AS density
FROM {{equal_width_bins binned}}
