WITH forms AS (SELECT target AS owner, * FROM application_train)
SELECT attribute, coalesce(text, 'MISSING') AS level, count(*) AS row_count, CAST(sum(owner) AS BIGINT) AS defaults,
       count(*) / (SELECT count(*) FROM application_train) AS share, sum(owner) / count(*) AS default_rate
FROM {{dense_cells forms}} WHERE is_text GROUP BY attribute, level
