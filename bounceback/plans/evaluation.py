"""Jobs that evaluate logged risk scores against observed readmissions.

``risk_scores`` is read from ``scores_dir`` if one is given, such as the output folder of a study.
A readmission is a subsequent admission within ``window`` days of discharge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.clinical import DECISION_THRESHOLD, READMISSION_WINDOW_DAYS
from bounceback.operators import (
    bootstrap,
    calibration,
    confusion,
    curves,
    paired,
    targeting,
)
from bounceback.operators.cases import (
    select_highest_risk_discharges,
    join_scores_to_admissions,
    filter_valid_scores,
)
from bounceback.operators.cohort import (
    LABEL,
    drop_last_admission,
    index_admissions,
    build_labelled_timelines,
)
from bounceback.operators.features import (
    CATEGORICAL_FEATURES,
    count_by,
    fill_zero,
    project_demographics,
)
from bounceback.sources.reports import publish
from bounceback.sources.tables import read_table
from bounceback.workspace import materialize, resolve_output_folder

_DEFAULT_WINDOW_DAYS = READMISSION_WINDOW_DAYS


def roc_curve_points(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute each model's exact ROC curve, dropping intermediate points between equal steps."""
    return curves.roc_curve(_load_threshold_counts(spark, data_dir, scores_dir, window))


def precision_recall_points(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute each model's precision and recall at every distinct score threshold."""
    return curves.pr_curve(_load_threshold_counts(spark, data_dir, scores_dir, window))


def compare_model_areas(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compare models by exact ROC AUC and precision-recall AUC."""
    return curves.compare_models(
        _load_threshold_counts(spark, data_dir, scores_dir, window)
    )


def approx_roc_curve(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Interpolate each ROC curve at 101 evenly spaced points for plotting."""
    return curves.interpolate_roc_curve(
        _load_threshold_counts(spark, data_dir, scores_dir, window)
    )


def roc_area_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each ROC AUC to quantify sampling noise."""
    return bootstrap.bootstrap_roc_auc_interval(
        _load_threshold_counts(spark, data_dir, scores_dir, window)
    )


def paired_model_differences(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Test the ROC AUC difference for each pair of models on the admissions both scored."""
    return paired.compute_paired_auc_differences(
        _load_scored_cases(spark, data_dir, scores_dir, window, "scored_at")
    )


def best_f1_thresholds(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Find the threshold that maximizes each model's F1, and report F1 at the default of 0.5."""
    return curves.find_best_f1_threshold(
        _load_threshold_counts(spark, data_dir, scores_dir, window)
    )


def confusion_counts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECISION_THRESHOLD,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute each model's confusion matrix at the given threshold."""
    cases = _load_scored_cases(spark, data_dir, scores_dir, window)
    confusion_df = confusion.compute_confusion_from_cases(cases, threshold=threshold)
    return confusion.confusion_matrix(confusion_df)


def per_class_report(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECISION_THRESHOLD,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with accuracy and averages."""
    cases = _load_scored_cases(spark, data_dir, scores_dir, window)
    confusion_df = confusion.compute_confusion_from_cases(cases, threshold=threshold)
    return confusion.classification_report(confusion_df)


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compare predicted risk with the observed readmission rate in ten score bins per model."""
    return calibration.compute_calibration_bins(
        _load_scored_cases(spark, data_dir, scores_dir, window)
    )


def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Fit a logistic recalibration per model that maps scores to calibrated probabilities."""
    return calibration.fit_recalibration(
        _load_scored_cases(spark, data_dir, scores_dir, window)
    )


def calibrated_risk_scores(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Recalibrate each model's valid scores, including those with no outcome yet."""
    scores = filter_valid_scores(
        read_table(spark, scores_dir or data_dir, "risk_scores")
    )
    coefficients = recalibrate_scores(spark, data_dir, scores_dir, window)
    return calibration.apply_recalibration(scores, coefficients)


def risk_capture_by_decile(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute each model's lift and cumulative share of readmissions by risk decile."""
    return targeting.compute_capture_by_decile(
        _load_scored_cases(spark, data_dir, scores_dir, window)
    )


def outreach_net_benefit(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = targeting.RISK_THRESHOLDS,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compare each model's net benefit per threshold with treat-all and treat-none baselines."""
    cases = _load_scored_cases(spark, data_dir, scores_dir, window)
    return targeting.compute_net_benefit(cases, thresholds=thresholds)


def subgroup_model_performance(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Evaluate each model by gender, race and ethnicity subgroup as a fairness check."""
    demographics = project_demographics(read_table(spark, data_dir, "patients"))
    timelines = build_labelled_timelines(
        read_table(spark, data_dir, "encounters"), window
    )
    cases = join_scores_to_admissions(
        read_table(spark, scores_dir or data_dir, "risk_scores"),
        fill_zero(drop_last_admission(timelines.attach(demographics).rows)),
    ).unpivot(
        ["model_name", "score", LABEL],
        list(CATEGORICAL_FEATURES),
        "attribute",
        "category",
    )
    group_cols = ["model_name", "attribute", "category"]
    metrics = curves.compute_curve_metrics(
        curves.compute_threshold_counts(cases, group_cols), group_cols
    )
    return metrics.select(*group_cols, "cases", "positives", "roc_auc", "tpr", "fpr")


def outreach_worklist(
    spark: SparkSession, data_dir: str, k: int = 5, scores_dir: str | None = None
) -> DataFrame:
    """Select the ``k`` highest-risk patients per hospital, discharge month and model."""
    scores = read_table(spark, scores_dir or data_dir, "risk_scores")
    encounters = read_table(spark, data_dir, "encounters", needs=["organization"])
    return select_highest_risk_discharges(scores, encounters, k)


def publish_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    scores_dir: str | None = None,
    window: int = _DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Publish the evaluation tables and return a per-model summary of the stored output.

    The tables hold the ROC and PR curves, AUCs, confusion matrix and classification report.
    """
    threshold_counts = materialize(
        _load_threshold_counts(spark, data_dir, scores_dir, window)
    )
    confusion_df = confusion.compute_confusion_from_thresholds(threshold_counts)
    published = publish(
        {
            "roc_curve": curves.roc_curve(threshold_counts),
            "pr_curve": curves.pr_curve(threshold_counts),
            "areas": curves.compare_models(threshold_counts),
            "confusion_matrix": confusion.confusion_matrix(confusion_df),
            "class_report": confusion.classification_report(confusion_df),
        },
        resolve_output_folder(spark, output_dir, "evaluation"),
        file_format,
    )
    case_counts = (
        published["confusion_matrix"]
        .groupBy("model_name")
        .agg(F.sum("cases").alias("cases"))
    )
    summary_aggs = (
        F.max(F.when(F.col("report_row") == report_row, F.col("f1"))).alias(metric_name)
        for report_row, metric_name in (
            ("accuracy", "accuracy"),
            ("macro avg", "macro_f1"),
        )
    )
    return (
        case_counts.join(
            count_by(published["roc_curve"], "model_name", "roc_points"), "model_name"
        )
        .join(count_by(published["pr_curve"], "model_name", "pr_points"), "model_name")
        .join(
            published["areas"].select("model_name", "roc_auc", "pr_auc"), "model_name"
        )
        .join(
            published["class_report"].groupBy("model_name").agg(*summary_aggs),
            "model_name",
        )
    )


def _load_scored_cases(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None,
    window: int,
    *required_cols: str
) -> DataFrame:
    scores = read_table(spark, scores_dir or data_dir, "risk_scores", required_cols)
    admissions = index_admissions(read_table(spark, data_dir, "encounters"), window)
    return join_scores_to_admissions(scores, admissions)


def _load_threshold_counts(
    spark: SparkSession, data_dir: str, scores_dir: str | None, window: int
) -> DataFrame:
    return curves.compute_threshold_counts(
        _load_scored_cases(spark, data_dir, scores_dir, window)
    )
