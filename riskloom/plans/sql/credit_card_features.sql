WITH history AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM credit_card_balance),
block AS MATERIALIZED (
    SELECT owner, 'credit_' || feature AS feature, value FROM {{standard_rollup history}}
    UNION ALL SELECT sk_id_curr, 'credit_sk_id_prev', count(sk_id_prev) FROM credit_card_balance GROUP BY sk_id_curr
)
SELECT * FROM {{per_application block}}
