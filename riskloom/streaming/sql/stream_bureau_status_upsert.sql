SELECT sk_id_bureau, sk_id_curr, bureau_balance_mean, bureau_balance_sum, bureau_balance_count
FROM {{status_by_loan}} LEFT JOIN bureau USING (sk_id_bureau)
