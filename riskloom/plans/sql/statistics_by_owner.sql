-- All statistics of `value` for each owner and feature, one row per statistic.
SELECT owner, feature, unnest(['sum', 'mean', 'min', 'max', 'var', 'std']) AS statistic,
       unnest([coalesce(sum(value), 0), avg(value), min(value), max(value), var_samp(value),
       stddev_samp(value)]) AS value
FROM $input GROUP BY owner, feature
