SELECT *,
       amt_payment / nullif(1 + amt_instalment, 0) AS payment_ratio,
       amt_instalment - amt_payment AS payment_diff,
       greatest(days_entry_payment - days_instalment, 0) AS dpd,
       greatest(days_instalment - days_entry_payment, 0) AS dbd
FROM (SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM installments_payments)
