-- The correlation of x and y for each subject, over the rows that have both; null if a side is constant.
SELECT subject, count(x) AS pair_count, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT subject, if(p.y IS NULL, NULL, p.x) AS x, if(p.x IS NULL, NULL, p.y) AS y FROM $input AS p)
GROUP BY subject
