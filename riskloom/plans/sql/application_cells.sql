-- The cells of train and test applications, without key and label.
WITH forms AS (
    SELECT {'is_train': is_train, 'sk_id_curr': sk_id_curr, 'target': target} AS owner,
           * EXCLUDE (is_train, sk_id_curr, target)
    FROM {{stacked_applications}}
)
SELECT owner.*, * EXCLUDE owner FROM {{owned_cells forms}}
