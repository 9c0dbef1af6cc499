WITH earlier AS (
    SELECT sk_id_curr AS owner, * EXCLUDE (sk_id_curr, sk_id_prev),
           amt_application / nullif(1 + amt_credit, 0) AS app_credit_perc
    FROM {{cleaned_previous}}
),
block AS MATERIALIZED (
    SELECT owner, 'prev_app_' || feature AS feature, value FROM {{standard_rollup earlier}}
    UNION ALL SELECT sk_id_curr, 'prev_app_sk_id_prev', count(*) FROM previous_application GROUP BY sk_id_curr
    UNION ALL SELECT * FROM {{previous_segment_features}}
)
SELECT * FROM {{per_application block}}
