SELECT * FROM {{application_features}}
UNION ALL SELECT * FROM {{bureau_features}}
UNION ALL SELECT * FROM {{previous_application_features}}
UNION ALL SELECT * FROM {{pos_cash_features}}
UNION ALL SELECT * FROM {{installment_features}}
UNION ALL SELECT * FROM {{credit_card_features}}
