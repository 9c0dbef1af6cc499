-- Sum, mean, max and variance of the numeric columns of each owner, and sum and mean of the encoded ones.
WITH encoded AS MATERIALIZED (SELECT * FROM {{encoded_null_as_level $input}})
SELECT owner, feature || '_' || statistic AS feature, value
FROM {{statistics_by_owner encoded}}
WHERE statistic IN ('sum', 'mean')
   OR (statistic IN ('max', 'var') AND feature IN (SELECT feature FROM encoded WHERE NOT is_encoded))
