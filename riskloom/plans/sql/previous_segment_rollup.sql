PIVOT (SELECT owner AS sk_id_curr, feature, value FROM {{previous_segment_features}})
ON feature IN (
    'approved_amt_annuity_min', 'approved_amt_annuity_max', 'approved_amt_annuity_mean',
    'approved_amt_application_min', 'approved_amt_application_max', 'approved_amt_application_mean',
    'approved_amt_credit_min', 'approved_amt_credit_max', 'approved_amt_credit_mean',
    'approved_app_credit_perc_min', 'approved_app_credit_perc_max', 'approved_app_credit_perc_mean',
    'approved_app_credit_perc_var',
    'approved_amt_down_payment_min', 'approved_amt_down_payment_max', 'approved_amt_down_payment_mean',
    'approved_amt_goods_price_min', 'approved_amt_goods_price_max', 'approved_amt_goods_price_mean',
    'approved_hour_appr_process_start_min', 'approved_hour_appr_process_start_max',
    'approved_hour_appr_process_start_mean',
    'approved_rate_down_payment_min', 'approved_rate_down_payment_max', 'approved_rate_down_payment_mean',
    'approved_days_decision_min', 'approved_days_decision_max', 'approved_days_decision_mean',
    'approved_cnt_payment_mean', 'approved_cnt_payment_sum',
    'refused_amt_annuity_min', 'refused_amt_annuity_max', 'refused_amt_annuity_mean',
    'refused_amt_application_min', 'refused_amt_application_max', 'refused_amt_application_mean',
    'refused_amt_credit_min', 'refused_amt_credit_max', 'refused_amt_credit_mean',
    'refused_app_credit_perc_min', 'refused_app_credit_perc_max', 'refused_app_credit_perc_mean',
    'refused_app_credit_perc_var',
    'refused_amt_down_payment_min', 'refused_amt_down_payment_max', 'refused_amt_down_payment_mean',
    'refused_amt_goods_price_min', 'refused_amt_goods_price_max', 'refused_amt_goods_price_mean',
    'refused_hour_appr_process_start_min', 'refused_hour_appr_process_start_max',
    'refused_hour_appr_process_start_mean',
    'refused_rate_down_payment_min', 'refused_rate_down_payment_max', 'refused_rate_down_payment_mean',
    'refused_days_decision_min', 'refused_days_decision_max', 'refused_days_decision_mean',
    'refused_cnt_payment_mean', 'refused_cnt_payment_sum'
)
USING max(value) GROUP BY sk_id_curr
