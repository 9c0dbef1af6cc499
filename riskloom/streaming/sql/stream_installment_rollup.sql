SELECT sk_id_curr, count(sk_id_prev) AS payment_count,
       coalesce(sum(payment_ratio), 0) AS payment_ratio_sum, avg(payment_ratio) AS payment_ratio_mean,
       max(payment_ratio) AS payment_ratio_max, var_samp(payment_ratio) AS payment_ratio_var,
       coalesce(sum(payment_diff), 0) AS payment_diff_sum, avg(payment_diff) AS payment_diff_mean,
       max(payment_diff) AS payment_diff_max, var_samp(payment_diff) AS payment_diff_var,
       coalesce(sum(dpd), 0) AS dpd_sum, avg(dpd) AS dpd_mean,
       max(dpd) AS dpd_max, var_samp(dpd) AS dpd_var,
       coalesce(sum(dbd), 0) AS dbd_sum, avg(dbd) AS dbd_mean,
       max(dbd) AS dbd_max, var_samp(dbd) AS dbd_var
FROM {{payment_behaviour}} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
