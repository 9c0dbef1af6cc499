SELECT sk_id_curr, attribute, if(is_outlier, NULL, number) AS value, is_outlier FROM {{flagged_outliers}}
