WITH forms AS (
    SELECT {'is_train': is_train, 'sk_id_curr': sk_id_curr} AS owner,
           * EXCLUDE (is_train, sk_id_curr, target, sources_mean)
    FROM {{derived_applications}}
)
SELECT owner.*, feature, value FROM {{encoded_null_as_level forms}}
