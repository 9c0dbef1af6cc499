WITH history AS (SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev) FROM pos_cash_balance),
block AS MATERIALIZED (
    SELECT owner, 'pos_' || feature AS feature, value FROM {{standard_rollup history}}
    UNION ALL SELECT sk_id_curr, 'pos_sk_id_prev', count(sk_id_prev) FROM pos_cash_balance GROUP BY sk_id_curr
)
SELECT * FROM {{per_application block}}
