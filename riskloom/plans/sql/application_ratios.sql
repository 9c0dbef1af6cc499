SELECT is_train, sk_id_curr, COLUMNS('_ratio$|^inc_per_') FROM {{derived_applications}}
