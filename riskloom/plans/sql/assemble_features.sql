SELECT is_train, sk_id_curr, target, CAST(count(*) AS INT) AS feature_count, list(value ORDER BY feature) AS features
FROM {{model_matrix}} JOIN {{stacked_applications}} USING (is_train, sk_id_curr)
GROUP BY is_train, sk_id_curr, target
