WITH counts AS (
    SELECT feature, count(*) AS row_count, count(*) - count(value) AS total
    FROM {{applicant_feature_table}} GROUP BY feature
)
SELECT feature, total, fraction, fraction < 60 AS kept FROM {{with_fraction counts}}
