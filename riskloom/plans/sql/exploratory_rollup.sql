-- Sum, mean and deviation of all columns of each owner.
WITH encoded AS (SELECT * FROM {{encoded_null_apart $input}})
SELECT owner, feature || '_' || statistic AS feature, value
FROM {{statistics_by_owner encoded}} WHERE statistic IN ('sum', 'mean', 'std')
