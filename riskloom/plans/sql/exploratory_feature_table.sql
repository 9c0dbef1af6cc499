SELECT * FROM {{exploratory_application_features}}
UNION ALL SELECT * FROM {{exploratory_history_features}}
