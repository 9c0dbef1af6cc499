SELECT attribute, count(number) AS value_count, avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min,
       quantile_cont(number, 0.25) AS p25, median(number) AS p50, quantile_cont(number, 0.75) AS p75, max(number) AS max
FROM {{table_cells previous_application}}
WHERE NOT is_text AND attribute NOT IN ('sk_id_prev', 'sk_id_curr')
GROUP BY attribute
