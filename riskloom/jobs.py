"""The jobs that the command line can run. Each takes a session and the folder of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    applications,
    audits,
    boosters,
    bureau,
    candidates,
    exploration,
    feature_table,
    incremental,
    ingest,
    matrix,
    payments,
    previous,
    refresh,
    scoring,
    validation,
)
from riskloom.streaming import ingest as streaming_ingest
from riskloom.streaming import monitoring as streaming_monitoring
from riskloom.streaming import rollups as streaming_rollups
from riskloom.streaming import scoring as streaming_scoring

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest.csv_ingest,
        ingest.csv_type_inference,
        ingest.csv_first_rows,
        ingest.source_csv_round_trip,
        audits.table_shapes,
        audits.application_preview,
        audits.missing_profile,
        audits.most_missing_columns,
        audits.sentinel_audit,
        audits.finite_check,
        audits.stack_check,
        audits.history_link_audit,
        audits.history_depth,
        audits.category_cardinality,
        audits.approx_cardinality,
        exploration.class_balance,
        exploration.default_rate_by_level,
        exploration.target_correlation,
        exploration.extreme_correlations,
        exploration.screened_correlation_matrix,
        exploration.employment_correlation,
        exploration.iqr_outlier_mask,
        exploration.correlation_shift,
        exploration.describe_columns,
        exploration.approx_describe_payments,
        exploration.day_histograms,
        exploration.tail_histogram,
        exploration.age_density_histogram,
        exploration.age_kernel_density,
        exploration.exploration_report,
        applications.application_features,
        applications.exploratory_application_features,
        applications.application_ratios,
        applications.external_score_features,
        applications.binary_factorize,
        applications.encode_with_train_levels,
        bureau.bureau_loan_status,
        bureau.bureau_status_by_applicant,
        bureau.bureau_segment_rollup,
        previous.previous_segment_rollup,
        payments.payment_lateness,
        feature_table.bureau_features,
        feature_table.previous_application_features,
        feature_table.pos_cash_features,
        feature_table.installment_features,
        feature_table.credit_card_features,
        feature_table.exploratory_history_features,
        feature_table.applicant_feature_table,
        feature_table.exploratory_feature_table,
        incremental.incremental_card_rollup,
        refresh.bureau_delivery_refresh,
        matrix.model_matrix,
        matrix.exploratory_model_matrix,
        matrix.assemble_features,
        matrix.sparse_feature_screen,
        matrix.feature_target_correlation,
        matrix.approx_feature_medians,
        matrix.impute_median,
        matrix.standard_scale,
        validation.holdout_split,
        validation.stratified_folds,
        validation.roc_auc,
        validation.accuracy,
        validation.approx_roc_auc,
        candidates.decision_tree,
        candidates.logistic_regression,
        candidates.random_forest,
        candidates.model_comparison,
        candidates.cross_val_accuracy,
        candidates.logistic_coefficients,
        boosters.boost_fixed_rounds,
        boosters.learning_curve,
        boosters.boost_early_stop,
        boosters.saved_model_scoring,
        boosters.feature_importance,
        boosters.select_by_importance,
        boosters.selected_feature_scores,
        scoring.score_applicants,
        scoring.out_of_fold_scores,
        scoring.score_calibration,
        scoring.fold_learning_curves,
        scoring.exploratory_scores,
        scoring.boost_parameter_search,
        streaming_ingest.stream_csv_ingest,
        streaming_monitoring.stream_missing_profile,
        streaming_rollups.stream_installment_rollup,
        streaming_rollups.stream_bureau_status_upsert,
        streaming_scoring.stream_application_scoring,
    )
}
