-- A histogram of x for each attribute, with as many bins as its rows say.
WITH ranges AS (
    SELECT attribute, bins, min(x) - if(min(x) = max(x), 0.5e0, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5e0, 0) AS high
    FROM $input WHERE x IS NOT NULL GROUP BY attribute, bins
),
counts AS (
    SELECT attribute, least(floor((x - low) * bins / (high - low)), bins - 1) AS bin, count(*) AS row_count
    FROM $input JOIN ranges USING (attribute, bins) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT attribute, CAST(bin AS INT) AS bin, low + (high - low) * bin / bins AS lower,
       low + (high - low) * (bin + 1) / bins AS upper, coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING (attribute, bin)
