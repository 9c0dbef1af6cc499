SELECT source, attribute, count(DISTINCT text) + CAST(bool_or(is_missing) AS INT) AS level_count,
       bool_or(is_missing) AS has_null,
       CASE WHEN 100000 * count_if(is_missing) >= 59995 * count(*) THEN 'dropped'
            WHEN level_count <= 2 THEN 'binary'
            ELSE 'indicators'
       END AS encoding
FROM (
    SELECT 'applications' AS source, * FROM {{application_cells}}
    UNION ALL BY NAME SELECT 'bureau' AS source, * FROM {{table_cells bureau}}
    UNION ALL BY NAME SELECT 'previous_application' AS source, * FROM {{table_cells previous_application}}
    UNION ALL BY NAME SELECT 'pos_cash_balance' AS source, * FROM {{table_cells pos_cash_balance}}
    UNION ALL BY NAME SELECT 'credit_card_balance' AS source, * FROM {{table_cells credit_card_balance}}
)
WHERE is_text GROUP BY source, attribute
