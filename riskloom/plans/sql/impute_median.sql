SELECT is_train, sk_id_curr, attribute, coalesce(number, fill) AS value, number IS NULL AS was_missing
FROM (
    SELECT *, median(number) FILTER (is_train = 1) OVER (PARTITION BY attribute) AS fill FROM {{application_cells}}
)
WHERE fill IS NOT NULL
