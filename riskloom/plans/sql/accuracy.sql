SELECT attribute AS score,
       count(*) FILTER (number < 0.5 AND target = 1) AS true_positives,
       count(*) FILTER (number < 0.5 AND target = 0) AS false_positives,
       count(*) FILTER (number >= 0.5 AND target = 0) AS true_negatives,
       count(*) FILTER (number >= 0.5 AND target = 1) AS false_negatives,
       (true_positives + true_negatives) / nullif(count(number), 0) AS accuracy
FROM {{train_numbers}} WHERE attribute IN ('ext_source_1', 'ext_source_2', 'ext_source_3') GROUP BY attribute
