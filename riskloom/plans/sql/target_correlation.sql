WITH pairs AS (SELECT attribute AS subject, number AS x, target AS y FROM {{train_numbers}})
SELECT subject AS attribute, pair_count, r FROM {{pair_correlation pairs}}
