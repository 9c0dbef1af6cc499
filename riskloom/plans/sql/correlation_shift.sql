WITH flagged AS (SELECT * FROM {{flagged_outliers}}),
unmasked AS (SELECT attribute AS subject, number AS x, target AS y FROM flagged),
masked AS (SELECT attribute AS subject, if(is_outlier, NULL, number) AS x, target AS y FROM flagged)
SELECT subject AS attribute, a.pair_count AS count_before, b.pair_count AS count_after,
       a.r AS r_before, b.r AS r_after, b.r - a.r AS shift
FROM {{pair_correlation unmasked}} AS a JOIN {{pair_correlation masked}} AS b USING (subject)
