WITH snapshots AS (
    SELECT sk_id_curr, sk_id_prev, months_balance IS NOT DISTINCT FROM -1 AS is_new,
           if(isfinite(amt_balance), amt_balance, NULL) AS amt_balance,
           if(isfinite(amt_drawn), amt_drawn, NULL) AS amt_drawn,
           if(isfinite(amt_repaid), amt_repaid, NULL) AS amt_repaid,
           CAST(overdue_day_count AS DOUBLE) AS overdue_day_count
    FROM credit_card_balance WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change,
       count(sk_id_prev) AS snapshot_count,
       coalesce(sum(amt_balance), 0) AS amt_balance_sum, avg(amt_balance) AS amt_balance_mean,
       max(amt_balance) AS amt_balance_max, var_samp(amt_balance) AS amt_balance_var,
       coalesce(sum(amt_drawn), 0) AS amt_drawn_sum, avg(amt_drawn) AS amt_drawn_mean,
       max(amt_drawn) AS amt_drawn_max, var_samp(amt_drawn) AS amt_drawn_var,
       coalesce(sum(amt_repaid), 0) AS amt_repaid_sum, avg(amt_repaid) AS amt_repaid_mean,
       max(amt_repaid) AS amt_repaid_max, var_samp(amt_repaid) AS amt_repaid_var,
       coalesce(sum(overdue_day_count), 0) AS overdue_day_count_sum, avg(overdue_day_count) AS overdue_day_count_mean,
       max(overdue_day_count) AS overdue_day_count_max, var_samp(overdue_day_count) AS overdue_day_count_var
FROM snapshots GROUP BY sk_id_curr
