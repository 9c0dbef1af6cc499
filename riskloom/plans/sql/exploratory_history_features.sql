WITH loan_status AS (SELECT sk_id_bureau, bureau_balance_sum AS status FROM {{status_by_loan}}),
loans AS (
    SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_bureau)
    FROM bureau LEFT JOIN loan_status USING (sk_id_bureau)
),
earlier AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM {{cleaned_previous}}),
shop_loans AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM pos_cash_balance),
payments AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM installments_payments),
cards AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM credit_card_balance),
block AS MATERIALIZED (
    SELECT owner, 'bureau_' || feature AS feature, value FROM {{exploratory_rollup loans}}
    UNION ALL SELECT owner, 'prev_app_' || feature, value FROM {{exploratory_rollup earlier}}
    UNION ALL SELECT owner, 'pos_' || feature, value FROM {{exploratory_rollup shop_loans}}
    UNION ALL SELECT owner, 'install_' || feature, value FROM {{exploratory_rollup payments}}
    UNION ALL SELECT owner, 'credit_' || feature, value FROM {{exploratory_rollup cards}}
    UNION ALL SELECT sk_id_curr, 'bureau_sk_id_bureau', count(sk_id_bureau) FROM bureau GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'prev_app_sk_id_prev', count(sk_id_prev) FROM previous_application GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'pos_sk_id_prev', count(sk_id_prev) FROM pos_cash_balance GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'install_sk_id_prev', count(sk_id_prev) FROM installments_payments GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'credit_sk_id_prev', count(sk_id_prev) FROM credit_card_balance GROUP BY 1
)
SELECT * FROM {{per_application block}}
