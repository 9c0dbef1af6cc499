-- The cleaned applications with their ratios and the combinations of their external scores.
WITH plain AS (
    SELECT * REPLACE (
        nullif(days_employed, 365243) AS days_employed,
        if(isfinite(cnt_fam_members), cnt_fam_members, NULL) AS cnt_fam_members,
        if(isfinite(amt_income_total), amt_income_total, NULL) AS amt_income_total,
        if(isfinite(amt_credit), amt_credit, NULL) AS amt_credit,
        if(isfinite(amt_annuity), amt_annuity, NULL) AS amt_annuity,
        if(isfinite(amt_goods_price), amt_goods_price, NULL) AS amt_goods_price,
        if(isfinite(days_last_phone_change), days_last_phone_change, NULL) AS days_last_phone_change,
        if(isfinite(own_car_age), own_car_age, NULL) AS own_car_age,
        if(isfinite(ext_source_1), ext_source_1, NULL) AS ext_source_1,
        if(isfinite(ext_source_2), ext_source_2, NULL) AS ext_source_2,
        if(isfinite(ext_source_3), ext_source_3, NULL) AS ext_source_3
    )
    FROM {{stacked_applications}}
),
filled AS (
    SELECT * REPLACE (coalesce(cnt_fam_members, (SELECT median(cnt_fam_members) FROM plain)) AS cnt_fam_members)
    FROM plain
)
SELECT *,
       amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
       amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
       amt_credit / nullif(amt_income_total, 0) AS credit_to_income_ratio,
       amt_annuity / nullif(amt_income_total, 0) AS annuity_to_income_ratio,
       amt_income_total / nullif(cnt_fam_members, 0) AS inc_per_memb,
       amt_income_total / nullif(1e0 + cnt_children, 0) AS inc_per_chld,
       days_employed / nullif(days_birth, 0) AS employ_to_birth_ratio,
       own_car_age / nullif(days_birth, 0) AS car_to_birth_ratio,
       days_last_phone_change / nullif(days_birth, 0) AS phone_to_birth_ratio,
       own_car_age / nullif(days_employed, 0) AS car_to_employ_ratio,
       ext_source_1 * ext_source_2 AS sources_prod12,
       ext_source_1 * ext_source_3 AS sources_prod13,
       ext_source_2 * ext_source_3 AS sources_prod23,
       ext_source_1 * ext_source_2 * ext_source_3 AS sources_prod123,
       list_avg([ext_source_1, ext_source_2, ext_source_3]) AS sources_mean,
       list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS scores_std
FROM filled
