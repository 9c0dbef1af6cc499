WITH numbers AS (SELECT * FROM {{application_cells}}),
scales AS (
    SELECT attribute, favg(number) AS mean, if(min(number) = max(number), 1, stddev_pop(number)) AS deviation
    FROM numbers WHERE is_train = 1 AND number IS NOT NULL GROUP BY attribute
)
SELECT is_train, sk_id_curr, attribute, (number - mean) / deviation AS value FROM numbers JOIN scales USING (attribute)
