WITH marked AS (
    SELECT unnest([
               {'applicant': sk_id_curr, 'segment': 'approved', 'inside': name_contract_status = 'Approved'},
               {'applicant': sk_id_curr, 'segment': 'refused', 'inside': name_contract_status = 'Refused'}
           ]) AS owner,
           COLUMNS('^amt_'), hour_appr_process_start, rate_down_payment, days_decision, cnt_payment,
           amt_application / nullif(1 + amt_credit, 0) AS app_credit_perc
    FROM {{cleaned_previous}}
)
SELECT owner, feature, value FROM {{segment_statistics marked}}
WHERE CASE attribute
    WHEN 'cnt_payment' THEN statistic IN ('mean', 'sum')
    WHEN 'app_credit_perc' THEN statistic IN ('min', 'max', 'mean', 'var')
    ELSE statistic IN ('min', 'max', 'mean')
END
