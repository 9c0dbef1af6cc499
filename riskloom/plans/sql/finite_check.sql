WITH forms AS (SELECT * FROM {{derived_applications}}),
operands (feature, dividend, divisor) AS (
    SELECT 'credit_to_annuity_ratio', amt_credit, amt_annuity FROM forms
    UNION ALL SELECT 'credit_to_goods_ratio', amt_credit, amt_goods_price FROM forms
    UNION ALL SELECT 'credit_to_income_ratio', amt_credit, amt_income_total FROM forms
    UNION ALL SELECT 'annuity_to_income_ratio', amt_annuity, amt_income_total FROM forms
    UNION ALL SELECT 'inc_per_memb', amt_income_total, cnt_fam_members FROM forms
    UNION ALL SELECT 'inc_per_chld', amt_income_total, 1e0 + cnt_children FROM forms
    UNION ALL SELECT 'employ_to_birth_ratio', days_employed, days_birth FROM forms
    UNION ALL SELECT 'car_to_birth_ratio', own_car_age, days_birth FROM forms
    UNION ALL SELECT 'phone_to_birth_ratio', days_last_phone_change, days_birth FROM forms
    UNION ALL SELECT 'car_to_employ_ratio', own_car_age, days_employed FROM forms
    UNION ALL SELECT 'app_credit_perc', amt_application, 1 + amt_credit FROM previous_application
    UNION ALL SELECT 'payment_ratio', amt_payment, 1 + amt_instalment FROM installments_payments
)
SELECT feature, count(*) AS row_count, count(*) FILTER (b = 0 AND a <> 0) AS infinite_count,
       count(*) FILTER (a IS NULL OR b IS NULL OR (a = 0 AND b = 0)) AS missing_count,
       infinite_count > 0 AND 100000 * missing_count < 59995 * row_count AS blocking
FROM (SELECT feature, if(isfinite(dividend), dividend, NULL) AS a, if(isfinite(divisor), divisor, NULL) AS b
    FROM operands)
GROUP BY feature
