WITH forms AS (
    SELECT {'is_train': is_train, 'sk_id_curr': sk_id_curr} AS owner,
           * EXCLUDE (is_train, sk_id_curr, target, sources_prod12, sources_prod13, sources_prod23, scores_std)
             RENAME (sources_prod123 AS new_sources_prod, sources_mean AS new_ext_sources_mean),
           coalesce(scores_std, avg(scores_std) OVER ()) AS new_scores_std
    FROM {{derived_applications}}
)
SELECT owner.*, if(regexp_matches(feature, '^[a-z]+_to_[a-z]+_ratio$|^inc_per_'), 'new_', '') || feature AS feature,
       value
FROM {{encoded_null_apart forms}}
