WITH feature_table AS MATERIALIZED (SELECT * FROM {{applicant_feature_table}})
SELECT * FROM {{prepared_features feature_table}}
