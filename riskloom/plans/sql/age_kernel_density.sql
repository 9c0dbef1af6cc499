WITH ages AS (
    SELECT unnest(['all', if(target = 1, 'default', 'repaid')]) AS curve, CAST(days_birth AS DOUBLE) AS v
    FROM application_train WHERE days_birth IS NOT NULL
),
ranges AS (
    SELECT curve, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
    FROM ages GROUP BY curve HAVING min(v) < max(v)
),
grid AS (SELECT *, low + (high - low) * point / 99 AS x FROM (SELECT *, unnest(range(100)) AS point FROM ranges))
SELECT curve, CAST(point AS INT) AS point, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN ages USING (curve) GROUP BY curve, point, x
