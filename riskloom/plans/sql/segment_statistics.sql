-- All statistics of every column over the rows of each applicant that are `inside` a segment; null without any.
WITH segment_cells AS (SELECT owner, attribute AS feature, number AS value FROM {{owned_cells $input}})
SELECT owner.applicant AS owner, feature AS attribute, statistic,
       owner.segment || '_' || feature || '_' || statistic AS feature, max(value) FILTER (owner.inside) AS value
FROM {{statistics_by_owner segment_cells}} AS s
GROUP BY s.owner.applicant, s.owner.segment, s.feature, statistic
