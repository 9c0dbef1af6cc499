SELECT sk_id_prev, sk_id_curr, instalment_no, payment_ratio, payment_diff, dpd, dbd FROM {{payment_behaviour}}
