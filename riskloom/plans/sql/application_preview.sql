SELECT is_train, sk_id_curr, target, contract_kind,
       if(isfinite(amt_income_total), amt_income_total, NULL) AS amt_income_total,
       if(isfinite(amt_credit), amt_credit, NULL) AS amt_credit,
       if(isfinite(amt_annuity), amt_annuity, NULL) AS amt_annuity, days_birth, days_employed
FROM {{stacked_applications}}
QUALIFY row_number() OVER (PARTITION BY is_train ORDER BY sk_id_curr) <= 5
