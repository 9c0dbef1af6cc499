WITH pairs AS (
    SELECT unnest(['raw', 'cleaned']) AS subject, unnest([days_employed, nullif(days_employed, 365243)]) AS x,
           target AS y
    FROM application_train
)
SELECT subject AS variant, pair_count, r FROM {{pair_correlation pairs}}
