WITH judged AS (
    SELECT file_name, line_no, texts,
           CASE WHEN texts IS NULL OR len(texts) > 16 THEN 'malformed'
                WHEN list_bool_or(list_transform(texts, lambda t, i: t IS NOT NULL AND NOT CASE
                    WHEN i IN (3, 4, 5) THEN true
                    WHEN i IN (1, 2) THEN regexp_full_match(t, ' *[+-]?[0-9]+ *') AND TRY_CAST(t AS BIGINT) IS NOT NULL
                    WHEN i IN (6, 8, 9, 10) THEN regexp_full_match(t, ' *[+-]?[0-9]+ *')
                        AND TRY_CAST(t AS INT) IS NOT NULL
                    ELSE regexp_full_match(t, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                         AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)
                END)) THEN 'bad_number'
                WHEN texts[1] IS NULL OR texts[2] IS NULL THEN 'missing_id'
           END AS problem
    FROM {{delivered_fields}} WHERE line_no > 1
)
SELECT file_name, line_no, problem,
       TRY_CAST(sound[1] AS BIGINT) AS sk_id_bureau,
       TRY_CAST(sound[2] AS BIGINT) AS sk_id_curr,
       sound[3] AS credit_active,
       sound[4] AS credit_kind,
       sound[5] AS currency_kind,
       TRY_CAST(sound[6] AS INT) AS days_opened,
       TRY_CAST(sound[7] AS DOUBLE) AS days_planned_end,
       TRY_CAST(sound[8] AS INT) AS days_last_report,
       TRY_CAST(sound[9] AS INT) AS overdue_day_count,
       TRY_CAST(sound[10] AS INT) AS cnt_credit_prolong,
       TRY_CAST(sound[11] AS DOUBLE) AS amt_credit_max_overdue,
       TRY_CAST(sound[12] AS DOUBLE) AS amt_credit_sum,
       TRY_CAST(sound[13] AS DOUBLE) AS amt_credit_sum_debt,
       TRY_CAST(sound[14] AS DOUBLE) AS amt_credit_sum_limit,
       TRY_CAST(sound[15] AS DOUBLE) AS amt_credit_sum_overdue,
       TRY_CAST(sound[16] AS DOUBLE) AS amt_annuity
FROM (SELECT *, if(problem IS NULL, texts, NULL) AS sound FROM judged)
