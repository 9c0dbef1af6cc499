SELECT 'class_balance' AS section, count(*) AS row_count FROM {{class_balance}}
UNION ALL SELECT 'target_correlation', count(*) FROM {{target_correlation}}
UNION ALL SELECT 'extreme_correlations', count(*) FROM {{extreme_correlations}}
UNION ALL SELECT 'screened_correlation_matrix', count(*) FROM {{screened_correlation_matrix}}
UNION ALL SELECT 'employment_correlation', count(*) FROM {{employment_correlation}}
UNION ALL SELECT 'correlation_shift', count(*) FROM {{correlation_shift}}
UNION ALL SELECT 'age_density_histogram', count(*) FROM {{age_density_histogram}}
UNION ALL SELECT 'age_kernel_density', count(*) FROM {{age_kernel_density}}
UNION ALL SELECT 'day_histograms', count(*) FROM {{day_histograms}}
UNION ALL SELECT 'tail_histogram', count(*) FROM {{tail_histogram}}
