-- Every feature of a history block for every application, null where the applicant has no such history.
SELECT is_train, sk_id_curr, wanted.feature, CAST(value AS DOUBLE) AS value
FROM (
    SELECT is_train, sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM $input)) AS feature
    FROM {{stacked_applications}}
) AS wanted
LEFT JOIN $input AS found ON found.owner = sk_id_curr AND found.feature = wanted.feature
