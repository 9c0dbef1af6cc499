WITH pairs AS (
    SELECT feature AS subject, value AS x, target AS y
    FROM {{applicant_feature_table}} JOIN application_train USING (sk_id_curr) WHERE is_train = 1
)
SELECT subject AS feature, pair_count, r, coalesce(abs(r) > 0.05, false) AS selected FROM {{pair_correlation pairs}}
