WITH marked AS (
    SELECT unnest([
               {'applicant': sk_id_curr, 'segment': 'active', 'inside': credit_active = 'Active'},
               {'applicant': sk_id_curr, 'segment': 'closed', 'inside': credit_active = 'Closed'}
           ]) AS owner,
           cnt_credit_prolong, COLUMNS('^amt_')
    FROM bureau
)
SELECT owner, feature, value FROM {{segment_statistics marked}} WHERE statistic IN ('mean', 'max', 'sum')
