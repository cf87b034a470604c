"""Test evaluation operators against hand-computed values and brute-force implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bounceback.operators import bootstrap, calibration, confusion, curves, targeting
from bounceback.plans import cohort_sql, evaluation, evaluation_sql
from bounceback.workspace import create_literal_table
from tests.support import (
    assert_same_table,
    fit_newton_logistic,
    pairwise_roc_auc,
    run_sql,
    sigmoid,
    to_pandas,
    to_sorted_tuples,
)

EXAMPLE_PREDICTIONS = [
    (1, 0.9),
    (0, 0.9),
    (1, 0.8),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def make_predictions_df(spark, **models):
    rows = [
        (name, int(y), float(score))
        for name, predictions in models.items()
        for y, score in predictions
    ]
    return create_literal_table(
        spark, rows, "model_name string, readmitted_30 int, score double"
    )


def log_loss(labels, probabilities):
    return -np.mean(
        np.where(labels == 1, np.log(probabilities), np.log1p(-probabilities))
    )


@pytest.fixture(scope="module")
def worked(spark):
    return curves.compute_threshold_counts(
        make_predictions_df(spark, m=EXAMPLE_PREDICTIONS)
    )


def test_roc_curve_drops_only_intermediate_points_between_equal_steps(worked):
    assert to_sorted_tuples(
        curves.roc_curve(worked).select("tp", "fp", "threshold")
    ) == [
        (0, 0, None),
        (1, 1, 0.9),
        (2, 1, 0.8),
        (3, 2, 0.5),
        (3, 5, 0.1),
    ]
    assert curves.roc_curve(worked, drop_intermediate=False).count() == 7


def test_roc_auc_counts_ties_as_half_and_pr_curve_starts_at_precision_one(worked):
    assert to_sorted_tuples(curves.compare_models(worked)) == [
        ("m", 8, 3, pytest.approx(0.8), pytest.approx(59 / 90))
    ]


def test_classification_report_matches_expected_metrics(worked):
    report = confusion.classification_report(
        confusion.compute_confusion_from_thresholds(worked)
    )
    assert {row[1]: row[2:] for row in to_sorted_tuples(report)} == {
        "No Readmission": pytest.approx((1, 0.6, 0.75, 5)),
        "Readmission": pytest.approx((0.6, 1, 0.75, 3)),
        "accuracy": (None, None, 0.75, 8),
        "macro avg": pytest.approx((0.8, 0.8, 0.75, 8)),
        "weighted avg": pytest.approx((0.85, 0.75, 0.75, 8)),
    }


def test_capture_by_decile_splits_duplicates_and_omits_empty_deciles(
    spark, tiny_slices
):
    duplicates = make_predictions_df(spark, m=[(1, 0.7)] * 4).withColumn(
        "encounter", F.lit("e")
    )
    deciles = targeting.compute_capture_by_decile(duplicates).select("decile", "cases")
    assert to_sorted_tuples(deciles) == [(1, 1), (3, 1), (6, 1), (8, 1)]


def test_approx_roc_curve_matches_interpolated_exact_curve(
    spark, messy_dir, tiny_slices
):
    exact = run_sql(messy_dir, evaluation_sql.ROC_CURVE_POINTS).to_pandas()
    exact = exact.dropna(subset=["tpr", "fpr"]).sort_values(["fpr", "tpr"])
    approximate = to_pandas(evaluation.approx_roc_curve(spark, messy_dir)).sort_values(
        "fpr_percent"
    )
    assert set(approximate["model_name"]) == set(exact["model_name"])
    for name, points in approximate.groupby("model_name"):
        curve = exact[exact["model_name"] == name]
        assert points["fpr_percent"].tolist() == list(range(101))
        assert points["tpr"].is_monotonic_increasing
        expected = np.interp(np.arange(101) / 100 + 1e-12, curve["fpr"], curve["tpr"])
        np.testing.assert_allclose(points["tpr"], expected, atol=1e-8)


def test_bootstrap_intervals_match_numpy_resampling(spark, small_dir):
    cases = run_sql(small_dir, evaluation_sql.CASES).to_pandas()
    rng = np.random.default_rng(0)
    intervals = evaluation.roc_area_bootstrap_interval(spark, small_dir).collect()
    assert len(intervals) == cases["model_name"].nunique()
    for row in intervals:
        labels, scores = cases[cases["model_name"] == row.model_name][
            ["actual", "score"]
        ].T.values
        resamples = rng.integers(len(labels), size=(3000, len(labels)))
        aucs = [
            pairwise_roc_auc(labels[indices], scores[indices]) for indices in resamples
        ]
        low, high = np.percentile(aucs, [2.5, 97.5])
        assert row.cases == len(labels)
        assert row.roc_auc == pytest.approx(pairwise_roc_auc(labels, scores))
        bounds = (row.lower_bound, row.upper_bound)
        assert bounds == pytest.approx((low, high), abs=(high - low) / 8)


def test_bootstrap_over_many_blocks_is_accurate_and_deterministic(spark, request):
    rng = np.random.default_rng(1)
    scores = rng.random(9000)
    labels = (rng.random(9000) < scores).astype(int)
    cases = make_predictions_df(
        spark, many=zip(labels, scores), one_label=[(1, 0.2), (1, 0.4)]
    )
    interval = bootstrap.bootstrap_roc_auc_interval(
        curves.compute_threshold_counts(cases)
    ).toArrow()

    concordant = scores[labels == 1][:, None] > scores[labels == 0][None, :]
    std_error = np.sqrt(
        sum(concordant.mean(axis).var() / concordant.shape[1 - axis] for axis in (0, 1))
    )
    ((name, case_count, auc, *bounds),) = to_sorted_tuples(interval)
    assert (name, case_count, auc) == ("many", 9000, pytest.approx(concordant.mean()))
    assert bounds == pytest.approx(
        [auc - 1.96 * std_error, auc + 1.96 * std_error], abs=std_error / 3
    )

    request.getfixturevalue("tiny_slices")
    recomputed = bootstrap.bootstrap_roc_auc_interval(
        curves.compute_threshold_counts(cases.repartition(3))
    )
    assert_same_table(recomputed, interval)


def test_recalibration_minimizes_log_loss_or_returns_null_if_no_minimum(
    spark, messy_dir
):
    cases = run_sql(messy_dir, evaluation_sql.CASES).to_pandas()
    fits = evaluation.recalibrate_scores(spark, messy_dir).collect()
    assert len(fits) == cases["model_name"].nunique()
    assert {fit.slope is None for fit in fits} == {True, False}
    for fit in fits:
        labels, scores = cases[cases["model_name"] == fit.model_name][
            ["actual", "score"]
        ].T.values
        probabilities = scores.clip(0.001, 0.999)
        logits = np.log(probabilities / (1 - probabilities))
        pairwise_diffs = logits[labels == 1][:, None] - logits[labels == 0][None, :]
        assert fit.cases == len(labels)
        assert fit.log_loss_before == pytest.approx(log_loss(labels, probabilities))
        if (pairwise_diffs > 0).any() and (pairwise_diffs < 0).any():
            intercept, slope = fit_newton_logistic(logits, labels)
            assert (fit.intercept, fit.slope) == pytest.approx(
                (intercept, slope), abs=1e-4
            )
            calibrated = sigmoid(intercept + slope * logits)
            assert fit.log_loss_after == pytest.approx(log_loss(labels, calibrated))
        else:
            assert (fit.intercept, fit.slope, fit.log_loss_after) == (None, None, None)


def test_calibrated_scores_preserve_ranking_and_average_to_observed_rate(
    spark, small_dir
):
    scores = to_pandas(evaluation.calibrated_risk_scores(spark, small_dir))
    raw_scores = run_sql(small_dir, "FROM risk_scores").to_pandas()
    assert (
        len(scores)
        == (raw_scores["model_name"].notna() & raw_scores["score"].between(0, 1)).sum()
    )

    labels = run_sql(small_dir, cohort_sql.LABEL_READMISSIONS).to_pandas()
    for _, cases in scores.merge(labels, left_on="encounter", right_on="id").groupby(
        "model_name"
    ):
        assert cases.sort_values("score")["calibrated_score"].is_monotonic_increasing
        assert cases["calibrated_score"].mean() == pytest.approx(
            cases["readmitted_30"].mean()
        )


def test_scores_are_unchanged_without_recalibration_coefficients(spark):
    separable = make_predictions_df(spark, perfect=[(0, 0.0), (1, 0.8)])
    calibrated = calibration.apply_recalibration(
        separable, calibration.fit_recalibration(separable)
    )
    assert to_sorted_tuples(calibrated.select("calibrated_score")) == [(0.0,), (0.8,)]


def test_recalibration_handles_nearly_separable_classes(spark):
    cases = [(0, 0.3)] * 200 + [(1, 0.7)] * 50 + [(1, 0.499), (0, 0.501)]
    fit = calibration.fit_recalibration(make_predictions_df(spark, sharp=cases)).first()
    labels, scores = np.array(cases).T
    expected = fit_newton_logistic(np.log(scores / (1 - scores)), labels)
    assert [fit.intercept, fit.slope] == pytest.approx(expected, abs=1e-4)


def test_recalibration_converges_with_nearly_identical_scores(spark):
    low, high = 0.5, 0.5 + 1e-13
    cases = [(0, low)] * 7 + [(1, low)] * 3 + [(0, high)] * 2 + [(1, high)] * 9
    fit = calibration.fit_recalibration(make_predictions_df(spark, flat=cases)).first()
    observed_rates = np.array([3 / 10] * 10 + [9 / 11] * 11)
    assert fit.log_loss_after == pytest.approx(
        log_loss(np.array(cases)[:, 0], observed_rates)
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.approx_roc_curve,
        evaluation.roc_area_bootstrap_interval,
        evaluation.recalibrate_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
