-- Every cell of the eight input tables.
SELECT 'application_train' AS table_name, * FROM {{table_cells application_train}}
UNION ALL SELECT 'application_test', * FROM {{table_cells application_test}}
UNION ALL SELECT 'bureau', * FROM {{table_cells bureau}}
UNION ALL SELECT 'bureau_balance', * FROM {{table_cells bureau_balance}}
UNION ALL SELECT 'previous_application', * FROM {{table_cells previous_application}}
UNION ALL SELECT 'pos_cash_balance', * FROM {{table_cells pos_cash_balance}}
UNION ALL SELECT 'installments_payments', * FROM {{table_cells installments_payments}}
UNION ALL SELECT 'credit_card_balance', * FROM {{table_cells credit_card_balance}}
