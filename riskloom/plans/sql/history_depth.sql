SELECT is_train, sk_id_curr, bureau_count, previous_count, pos_count, installment_count, card_count,
       coalesce(bureau_count, previous_count, pos_count, installment_count, card_count) IS NOT NULL AS has_history
FROM {{stacked_applications}}
LEFT JOIN (SELECT sk_id_curr, count(*) AS bureau_count FROM bureau GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS previous_count FROM previous_application GROUP BY 1)
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS pos_count FROM pos_cash_balance GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS installment_count FROM installments_payments GROUP BY 1)
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS card_count FROM credit_card_balance GROUP BY 1) USING (sk_id_curr)
