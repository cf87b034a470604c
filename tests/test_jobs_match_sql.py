"""Verify that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bounceback.operators.skew import MIN_SLICE_ROWS_SETTING
from bounceback.plans import (
    cohort,
    cohort_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    preparation,
    preparation_sql,
    rates,
    rates_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql, settings

STATEMENTS = {
    exports.export_profile: exports_sql.EXPORT_PROFILE,
    exports.export_integrity_audit: exports_sql.EXPORT_INTEGRITY_AUDIT,
    cohort.label_readmissions: cohort_sql.LABEL_READMISSIONS,
    cohort.admission_timeline: cohort_sql.ADMISSION_TIMELINE,
    cohort.cohort_attrition: cohort_sql.COHORT_ATTRITION,
    cohort.follow_up_labels: cohort_sql.FOLLOW_UP_LABELS,
    cohort.post_discharge_follow_up: cohort_sql.POST_DISCHARGE_FOLLOW_UP,
    cohort.time_to_next_admission_curve: cohort_sql.TIME_TO_NEXT_ADMISSION_CURVE,
    cohort.merged_hospital_stays: cohort_sql.MERGED_HOSPITAL_STAYS,
    cohort.readmission_chains: cohort_sql.READMISSION_CHAINS,
    rates.readmission_rate: rates_sql.READMISSION_RATE,
    rates.readmission_rate_by_window: rates_sql.READMISSION_RATE_BY_WINDOW,
    rates.monthly_readmission_trend: rates_sql.MONTHLY_READMISSION_TREND,
    rates.readmission_rate_by_demographics: rates_sql.READMISSION_RATE_BY_DEMOGRAPHICS,
    rates.readmission_rate_by_condition: rates_sql.READMISSION_RATE_BY_CONDITION,
    rates.organization_observed_expected: rates_sql.ORGANIZATION_OBSERVED_EXPECTED,
    rates.top_readmitted_patients: rates_sql.TOP_READMITTED_PATIENTS,
    features.admission_features: features_sql.ADMISSION_FEATURES,
    features.admission_demographics: features_sql.ADMISSION_DEMOGRAPHICS,
    features.stay_calendar_features: features_sql.STAY_CALENDAR_FEATURES,
    features.prior_admission_counts: features_sql.PRIOR_ADMISSION_COUNTS,
    features.high_risk_keyword_onsets: features_sql.HIGH_RISK_KEYWORD_ONSETS,
    features.high_risk_conditions_at_admission: features_sql.HIGH_RISK_CONDITIONS_AT_ADMISSION,
    features.admission_utilization: features_sql.ADMISSION_UTILIZATION,
    features.patient_age_and_totals: features_sql.PATIENT_AGE_AND_TOTALS,
    features.point_in_time_totals: features_sql.POINT_IN_TIME_TOTALS,
    features.active_medications_at_discharge: features_sql.ACTIVE_MEDICATIONS_AT_DISCHARGE,
    features.latest_observations_at_discharge: features_sql.LATEST_OBSERVATIONS_AT_DISCHARGE,
    preparation.modeling_table: preparation_sql.MODELING_TABLE,
    preparation.study_table_shapes: preparation_sql.STUDY_TABLE_SHAPES,
    preparation.label_counts: preparation_sql.LABEL_COUNTS,
    preparation.category_codes: preparation_sql.CATEGORY_CODES,
    preparation.split_balance_and_weights: preparation_sql.SPLIT_BALANCE_AND_WEIGHTS,
    preparation.feature_summary_by_label: preparation_sql.FEATURE_SUMMARY_BY_LABEL,
    preparation.feature_correlations: preparation_sql.FEATURE_CORRELATIONS,
    preparation.yearly_feature_drift: preparation_sql.YEARLY_FEATURE_DRIFT,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVE_POINTS,
    evaluation.precision_recall_points: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.compare_model_areas: evaluation_sql.COMPARE_MODEL_AREAS,
    evaluation.paired_model_differences: evaluation_sql.PAIRED_MODEL_DIFFERENCES,
    evaluation.best_f1_thresholds: evaluation_sql.BEST_F1_THRESHOLDS,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.per_class_report: evaluation_sql.PER_CLASS_REPORT,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.risk_capture_by_decile: evaluation_sql.RISK_CAPTURE_BY_DECILE,
    evaluation.outreach_net_benefit: evaluation_sql.OUTREACH_NET_BENEFIT,
    evaluation.subgroup_model_performance: evaluation_sql.SUBGROUP_MODEL_PERFORMANCE,
    evaluation.outreach_worklist: evaluation_sql.OUTREACH_WORKLIST,
    evaluation.publish_evaluation_report: evaluation_sql.EVALUATION_REPORT_SUMMARY,
    feed.ingest_encounter_feed: feed_sql.INGESTED_MESSAGES,
    feed.upsert_encounter_feed: feed_sql.MERGED_ENCOUNTERS,
    feed.refresh_labels_from_feed: feed_sql.LABEL_CHANGES,
    streams.stream_feed_current_encounters: feed_sql.CURRENT_VISITS,
    streams.stream_daily_class_counts: streams_sql.DAILY_CLASS_COUNTS,
    streams.stream_readmission_labels: streams_sql.READMISSION_LABELS,
    streams.stream_admission_risk_factors: streams_sql.ADMISSION_RISK_FACTORS,
    streams.stream_score_monitor: streams_sql.MONTHLY_SCORE_OUTCOMES,
}

INPUTS = {
    "stored": ("small_dir", {}),
    "messy_with_hot_keys": ("messy_dir", {MIN_SLICE_ROWS_SETTING: "2"}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=INPUTS)
def runs(request, spark):
    """Yield the input directory and a future for each selected job.

    Jobs run concurrently because they spend most of their time waiting on small inputs.
    """
    fixture_name, overrides = INPUTS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    jobs = [case["job"] for case in cases if case["runs"] == request.param]

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with settings(spark, overrides), ThreadPoolExecutor(5) as pool:
        yield data_dir, {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    assert_same_table(futures[job].result(), run_sql(data_dir, STATEMENTS[job]))
