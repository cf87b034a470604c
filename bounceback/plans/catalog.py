"""Registry of the jobs available from the command line."""

from bounceback.plans import (
    cohort,
    evaluation,
    exports,
    features,
    feed,
    preparation,
    rates,
    streams,
    study,
    training,
)

JOBS = (
    study.readmission_study,
    study.publish_study_scores,
    exports.load_clinical_export,
    exports.export_profile,
    exports.export_integrity_audit,
    exports.approx_distinct_patients,
    exports.approx_stay_and_gap_quantiles,
    cohort.label_readmissions,
    cohort.admission_timeline,
    cohort.cohort_attrition,
    cohort.follow_up_labels,
    cohort.post_discharge_follow_up,
    cohort.time_to_next_admission_curve,
    cohort.merged_hospital_stays,
    cohort.readmission_chains,
    rates.readmission_rate,
    rates.readmission_rate_by_window,
    rates.monthly_readmission_trend,
    rates.readmission_rate_by_demographics,
    rates.readmission_rate_by_condition,
    rates.organization_observed_expected,
    rates.top_readmitted_patients,
    features.admission_features,
    features.admission_demographics,
    features.stay_calendar_features,
    features.prior_admission_counts,
    features.high_risk_keyword_onsets,
    features.high_risk_conditions_at_admission,
    features.admission_utilization,
    features.patient_age_and_totals,
    features.point_in_time_totals,
    features.active_medications_at_discharge,
    features.latest_observations_at_discharge,
    preparation.modeling_table,
    preparation.study_table_shapes,
    preparation.label_counts,
    preparation.category_codes,
    preparation.stratified_split,
    preparation.split_balance_and_weights,
    preparation.standardized_train_test_sets,
    preparation.feature_summary_by_label,
    preparation.feature_correlations,
    preparation.yearly_feature_drift,
    training.logistic_regression_scores,
    training.random_forest_scores,
    training.gradient_boosting_scores,
    training.forest_top_features,
    training.logistic_risk_factors,
    training.coded_history_risk_factors,
    training.explain_boosted_scores,
    training.cross_validate_models,
    training.grid_search_logistic,
    training.patient_grouped_validation,
    training.temporal_backtest,
    training.score_latest_admissions,
    evaluation.roc_curve_points,
    evaluation.precision_recall_points,
    evaluation.compare_model_areas,
    evaluation.approx_roc_curve,
    evaluation.roc_area_bootstrap_interval,
    evaluation.paired_model_differences,
    evaluation.best_f1_thresholds,
    evaluation.confusion_counts,
    evaluation.per_class_report,
    evaluation.score_calibration,
    evaluation.recalibrate_scores,
    evaluation.calibrated_risk_scores,
    evaluation.risk_capture_by_decile,
    evaluation.outreach_net_benefit,
    evaluation.subgroup_model_performance,
    evaluation.outreach_worklist,
    evaluation.publish_evaluation_report,
    feed.ingest_encounter_feed,
    feed.upsert_encounter_feed,
    feed.refresh_labels_from_feed,
    streams.stream_feed_current_encounters,
    streams.stream_daily_class_counts,
    streams.stream_readmission_labels,
    streams.stream_admission_risk_factors,
    streams.stream_discharge_scoring,
    streams.stream_score_monitor,
)
