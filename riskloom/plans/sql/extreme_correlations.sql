SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY if(side = 'lowest', r, -r),
       attribute) AS INT) AS position,
       attribute, r
FROM (SELECT unnest(['lowest', 'highest']) AS side, attribute, r FROM {{target_correlation}} WHERE r IS NOT NULL)
QUALIFY position <= 10
