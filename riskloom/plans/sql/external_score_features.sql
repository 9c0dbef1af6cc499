SELECT is_train, sk_id_curr, COLUMNS('^sources_'), scores_std,
       coalesce(scores_std, avg(scores_std) OVER ()) AS scores_std_filled
FROM {{derived_applications}}
