WITH loans AS (
    SELECT sk_id_curr, bureau_balance_mean AS status_mean, CAST(bureau_balance_sum AS DOUBLE) AS status_sum,
           CAST(bureau_balance_count AS DOUBLE) AS status_count
    FROM {{bureau_loan_status}}
)
SELECT sk_id_curr, count(*) AS loan_count, count(status_count) AS reported_loans,
       coalesce(sum(status_mean), 0) AS status_mean_sum, avg(status_mean) AS status_mean_mean,
       max(status_mean) AS status_mean_max, var_samp(status_mean) AS status_mean_var,
       coalesce(sum(status_sum), 0) AS status_sum_sum, avg(status_sum) AS status_sum_mean,
       max(status_sum) AS status_sum_max, var_samp(status_sum) AS status_sum_var,
       coalesce(sum(status_count), 0) AS status_count_sum, avg(status_count) AS status_count_mean,
       max(status_count) AS status_count_max, var_samp(status_count) AS status_count_var
FROM loans GROUP BY sk_id_curr
