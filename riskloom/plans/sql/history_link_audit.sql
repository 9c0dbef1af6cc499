WITH children (child_table, id, size) AS (
    SELECT 'bureau_balance', sk_id_bureau, count(*) FROM bureau_balance GROUP BY 2
    UNION ALL SELECT 'bureau', sk_id_curr, count(*) FROM bureau GROUP BY 2
    UNION ALL SELECT 'previous_application', sk_id_curr, count(*) FROM previous_application GROUP BY 2
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, count(*) FROM pos_cash_balance GROUP BY 2
    UNION ALL SELECT 'installments_payments', sk_id_curr, count(*) FROM installments_payments GROUP BY 2
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, count(*) FROM credit_card_balance GROUP BY 2
),
known (child_table, id, is_parent) AS (
    SELECT 'bureau_balance', sk_id_bureau, true FROM bureau
    UNION
    SELECT unnest(['bureau', 'previous_application', 'pos_cash_balance', 'installments_payments',
           'credit_card_balance']),
           sk_id_curr, true
    FROM {{stacked_applications}}
)
SELECT child_table, CAST(coalesce(sum(size), 0) AS BIGINT) AS child_rows,
       CAST(coalesce(sum(size) FILTER (id IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(size) FILTER (id IS NOT NULL AND is_parent IS NULL), 0) AS BIGINT) AS orphan_rows,
       CAST(coalesce(sum(size) FILTER (is_parent), 0) AS BIGINT) AS linked_rows,
       count(is_parent) AS parents, count(is_parent) FILTER (size IS NULL) AS childless_parents,
       coalesce(max(size) FILTER (is_parent), 0) AS max_rows_per_parent
FROM children FULL JOIN known USING (child_table, id) GROUP BY child_table
