SELECT sk_id_curr, target, attribute, number,
       coalesce(greatest(q1 - number, number - q3) > 1.5 * (q3 - q1) + 1e-9, false) AS is_outlier
FROM (
    SELECT *, quantile_cont(number, 0.25) OVER same AS q1, quantile_cont(number, 0.75) OVER same AS q3
    FROM {{train_numbers}} WHERE attribute NOT IN ('sk_id_curr', 'target')
    WINDOW same AS (PARTITION BY attribute)
)
