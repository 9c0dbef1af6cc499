PIVOT (SELECT owner AS sk_id_curr, feature, value FROM {{bureau_segment_features}})
ON feature IN (
    'active_amt_credit_max_overdue_mean', 'active_amt_credit_max_overdue_max', 'active_amt_credit_max_overdue_sum',
    'active_cnt_credit_prolong_mean', 'active_cnt_credit_prolong_max', 'active_cnt_credit_prolong_sum',
    'active_amt_credit_sum_mean', 'active_amt_credit_sum_max', 'active_amt_credit_sum_sum',
    'active_amt_credit_sum_debt_mean', 'active_amt_credit_sum_debt_max', 'active_amt_credit_sum_debt_sum',
    'active_amt_credit_sum_limit_mean', 'active_amt_credit_sum_limit_max', 'active_amt_credit_sum_limit_sum',
    'active_amt_credit_sum_overdue_mean', 'active_amt_credit_sum_overdue_max', 'active_amt_credit_sum_overdue_sum',
    'active_amt_annuity_mean', 'active_amt_annuity_max', 'active_amt_annuity_sum',
    'closed_amt_credit_max_overdue_mean', 'closed_amt_credit_max_overdue_max', 'closed_amt_credit_max_overdue_sum',
    'closed_cnt_credit_prolong_mean', 'closed_cnt_credit_prolong_max', 'closed_cnt_credit_prolong_sum',
    'closed_amt_credit_sum_mean', 'closed_amt_credit_sum_max', 'closed_amt_credit_sum_sum',
    'closed_amt_credit_sum_debt_mean', 'closed_amt_credit_sum_debt_max', 'closed_amt_credit_sum_debt_sum',
    'closed_amt_credit_sum_limit_mean', 'closed_amt_credit_sum_limit_max', 'closed_amt_credit_sum_limit_sum',
    'closed_amt_credit_sum_overdue_mean', 'closed_amt_credit_sum_overdue_max', 'closed_amt_credit_sum_overdue_sum',
    'closed_amt_annuity_mean', 'closed_amt_annuity_max', 'closed_amt_annuity_sum'
)
USING max(value) GROUP BY sk_id_curr
