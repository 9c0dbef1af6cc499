-- The dense features of a feature table, filled with train medians and standardised by the train rows.
WITH kept AS (
    SELECT feature, median(value) FILTER (is_train = 1) AS fill
    FROM $input GROUP BY feature
    HAVING 100000 * (count(*) - count(value)) < 59995 * count(*) AND fill IS NOT NULL
),
complete AS (
    SELECT is_train, sk_id_curr, feature, coalesce(value, fill) AS x FROM $input JOIN kept USING (feature)
),
scales AS (
    SELECT feature, favg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM complete WHERE is_train = 1 GROUP BY feature
)
SELECT is_train, sk_id_curr, feature, (x - mean) / deviation AS value FROM complete JOIN scales USING (feature)
