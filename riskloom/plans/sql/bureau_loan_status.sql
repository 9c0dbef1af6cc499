SELECT sk_id_bureau, sk_id_curr, bureau_balance_mean, bureau_balance_sum, bureau_balance_count
FROM bureau LEFT JOIN {{status_by_loan}} USING (sk_id_bureau)
