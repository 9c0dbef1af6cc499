SELECT sk_id_bureau, avg(band) AS bureau_balance_mean, CAST(sum(band) AS BIGINT) AS bureau_balance_sum,
       count(*) AS bureau_balance_count
FROM (SELECT sk_id_bureau, CAST(if(status IN ('C', 'X'), '0', status) AS INT) AS band FROM bureau_balance)
GROUP BY sk_id_bureau
