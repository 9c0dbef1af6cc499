WITH history AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM {{payment_behaviour}}),
block AS MATERIALIZED (
    SELECT owner, 'install_' || feature AS feature, value FROM {{standard_rollup history}}
    UNION ALL SELECT sk_id_curr, 'install_sk_id_prev', count(sk_id_prev) FROM installments_payments GROUP BY sk_id_curr
)
SELECT * FROM {{per_application block}}
