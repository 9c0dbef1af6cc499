-- The Mann-Whitney statistic, from the mid-ranks of the defaults in order of falling score.
WITH ranked AS (
    SELECT attribute, number, target,
           rank() OVER (PARTITION BY attribute ORDER BY number DESC NULLS LAST)
               + (count(*) OVER (PARTITION BY attribute, number) - 1) / 2 AS mid_rank
    FROM {{train_numbers}} WHERE attribute IN ('ext_source_1', 'ext_source_2', 'ext_source_3')
)
SELECT attribute AS score, count(number) FILTER (target = 1) AS positives,
       count(number) FILTER (target = 0) AS negatives,
       (sum(mid_rank) FILTER (target = 1 AND number IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY attribute
