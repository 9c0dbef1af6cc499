WITH feature_table AS MATERIALIZED (SELECT * FROM {{exploratory_feature_table}})
SELECT * FROM {{prepared_features feature_table}}
