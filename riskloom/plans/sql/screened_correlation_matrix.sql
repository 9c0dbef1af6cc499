WITH screened AS (
    SELECT * FROM {{train_numbers}}
    WHERE attribute IN (SELECT attribute FROM {{target_correlation}} WHERE abs(r) > 0.05)
),
column_pairs AS (
    SELECT [a.attribute, b.attribute] AS subject, a.number AS x, b.number AS y
    FROM screened AS a JOIN screened AS b USING (sk_id_curr)
)
SELECT subject[1] AS attribute_a, subject[2] AS attribute_b, pair_count, r FROM {{pair_correlation column_pairs}}
