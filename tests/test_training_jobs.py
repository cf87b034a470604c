"""End-to-end tests for the training jobs, using their full configuration."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from bounceback.models.deployment import Scorer
from bounceback.operators.features import FEATURES, build_admission_features
from bounceback.plans import (
    evaluation,
    features_sql,
    preparation,
    preparation_sql,
    rates_sql,
    streams,
    study,
    training,
    training_sql,
)
from bounceback.sources.reports import read_published
from bounceback.sources.tables import read_clinical_tables
from tests.samples import make_visit
from tests.support import (
    assert_same_table,
    fit_balanced_logistic,
    fit_newton_logistic,
    pairwise_roc_auc,
    run_sql,
    sigmoid,
    to_pandas,
    to_sorted_tuples,
    write_hospital_tables,
)


def load_modeling_table(data_dir):
    return run_sql(data_dir, preparation_sql.MODELING_TABLE).to_pandas().set_index("id")


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def full_runs(spark, medium_dir, outputs):
    """Return futures for the gradient boosting jobs, run concurrently as they spend most time waiting."""
    jobs = {
        "folds": training.cross_validate_models,
        "study": partial(study.readmission_study, output_dir=str(outputs / "study")),
        "sensitivity": partial(
            study.publish_study_scores, output_dir=str(outputs / "sensitivity")
        ),
        "boosted": training.gradient_boosting_scores,
        "explained": training.explain_boosted_scores,
    }

    def run_job(job):
        return job(spark, medium_dir).toArrow()

    with ThreadPoolExecutor(len(jobs)) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def test_study_publishes_internally_consistent_evaluation(
    spark, medium_dir, full_runs, outputs
):
    metrics = full_runs["study"].result().to_pandas().set_index("model_name")
    published = read_published(spark, str(outputs / "study"))
    report = {name: to_pandas(df) for name, df in published.items()}

    admission_count = len(load_modeling_table(medium_dir))
    assert set(metrics.index) == {
        "logistic_regression",
        "random_forest",
        "gradient_boosting",
    }
    assert set(metrics["test_rows"]) == {-(-admission_count // 5)}
    assert set(metrics["train_rows"] + metrics["test_rows"]) == {admission_count}
    assert metrics["roc_auc"].between(0.65, 0.95).all()
    for name, model_metrics in metrics.iterrows():
        roc, pr = (
            report[curve][report[curve]["model_name"] == name].sort_values(["tp", "fp"])
            for curve in ("roc_curve", "pr_curve")
        )
        assert np.trapezoid(roc["tpr"], roc["fpr"]) == pytest.approx(
            model_metrics["roc_auc"]
        )
        assert np.trapezoid(pr["precision"], pr["recall"]) == pytest.approx(
            model_metrics["pr_auc"]
        )

    confusion = report["confusion_matrix"]
    accuracy = (
        confusion[confusion["actual"] == confusion["predicted"]]["cases"].sum()
        / confusion["cases"].sum()
    )
    assert accuracy == pytest.approx(metrics.at["gradient_boosting", "accuracy"])
    assert report["readmission_rate"]["index_admissions"].item() == admission_count
    assert report["split_sizes"]["row_count"].sum() == admission_count
    assert "high_risk_conditions" in set(report["top_features"]["feature"])
    expected_row_counts = {
        "table_shapes": 8,
        "label_counts": 2,
        "class_report": 5,
        "top_features": 10,
    }
    assert {
        name: len(report[name]) for name in expected_row_counts
    } == expected_row_counts


def test_published_scores_reproduce_study_aucs(spark, medium_dir, full_runs, outputs):
    study_metrics = full_runs["study"].result()
    recomputed_aucs = evaluation.compare_model_areas(
        spark, medium_dir, str(outputs / "study")
    )
    columns = ["model_name", "roc_auc", "pr_auc"]
    assert_same_table(recomputed_aucs.select(columns), study_metrics.select(columns))
    rate = read_published(spark, str(outputs / "study"))["readmission_rate"]
    assert_same_table(rate, run_sql(medium_dir, rates_sql.READMISSION_RATE))


def test_boosted_scores_cover_test_set_and_match_its_readmission_rate(
    spark, medium_dir, full_runs
):
    scored_df = full_runs["boosted"].result().to_pandas()
    test_df = (
        preparation.stratified_split(spark, medium_dir)
        .where("split = 'test'")
        .drop("split")
    )
    assert sorted(zip(scored_df["id"], scored_df["readmitted_30"])) == to_sorted_tuples(
        test_df
    )
    assert (
        0.65 < pairwise_roc_auc(scored_df["readmitted_30"], scored_df["score"]) < 0.95
    )
    assert scored_df["score"].mean() == pytest.approx(
        scored_df["readmitted_30"].mean(), abs=0.06
    )
    assert (scored_df["prediction"] == (scored_df["score"] >= 0.5)).all()


def test_explanations_sum_to_log_odds_of_boosted_scores(medium_dir, full_runs):
    explanations = full_runs["explained"].result().to_pandas()
    scores = (
        full_runs["boosted"].result().to_pandas().set_index("id")["score"].sort_index()
    )
    values = explanations.pivot(index="id", columns="feature", values="feature_value")
    assert list(values.index) == list(scores.index) and len(explanations) == 17 * len(
        scores
    )
    np.testing.assert_allclose(
        values, load_modeling_table(medium_dir).loc[values.index, values.columns]
    )

    by_id = explanations.groupby("id")
    log_odds = by_id["base_log_odds"].first() + by_id["contribution"].sum()
    np.testing.assert_allclose(log_odds, np.log(scores / (1 - scores)), atol=1e-9)


def test_all_models_are_evaluated_on_same_five_stratified_folds(medium_dir, full_runs):
    results = full_runs["folds"].result().to_pandas()
    negatives, positives = np.bincount(load_modeling_table(medium_dir)["readmitted_30"])
    expected = []
    for fold in range(5):
        sizes = [count // 5 + (fold < count % 5) for count in (negatives, positives)]
        expected.append(
            [fold, negatives + positives - sum(sizes), sum(sizes), sizes[1]]
        )

    assert len(results) == 15 and set(results["model_name"]) == set(
        training.build_model_fitters()
    )
    for _, model_results in results.sort_values("fold").groupby("model_name"):
        sizes = model_results[["fold", "train_rows", "test_rows", "test_positives"]]
        assert sizes.to_numpy().tolist() == expected
    assert results["roc_auc"].between(0.65, 0.95).all()


def test_each_window_and_seed_has_its_own_split_and_output(
    spark, medium_dir, full_runs, outputs
):
    published = full_runs["sensitivity"].result().to_pandas()
    runs = published.groupby(["window_days", "seed"])
    assert list(runs.groups) == [(30, 42), (90, 7)]
    for (window_days, seed), run_df in runs:
        split_df = preparation.stratified_split(
            spark, medium_dir, int(seed), int(window_days)
        )
        test_rows = to_sorted_tuples(split_df.where("split = 'test'").drop("split"))
        run_dir = outputs / "sensitivity" / f"window-{window_days}-seed-{seed}"
        published_aucs = read_published(spark, str(run_dir / "evaluation"))["areas"]
        recomputed_aucs = evaluation.compare_model_areas(
            spark, medium_dir, str(run_dir), int(window_days)
        )
        assert_same_table(published_aucs, recomputed_aucs)
        for name, roc_auc in published_aucs.select("model_name", "roc_auc").collect():
            scored_df = run_df[run_df["model_name"] == name]
            assert (
                sorted(zip(scored_df["encounter"], scored_df["readmitted"]))
                == test_rows
            )
            assert roc_auc == pytest.approx(
                pairwise_roc_auc(scored_df["readmitted"], scored_df["score"])
            )
            assert 0.6 < roc_auc < 0.95

    standalone = full_runs["boosted"].result().to_pandas()
    baseline = published.query("seed == 42 and model_name == 'gradient_boosting'")
    assert dict(zip(baseline["encounter"], baseline["score"])) == dict(
        zip(standalone["id"], standalone["score"])
    )


def test_code_coefficients_minimize_penalized_loss(
    spark, messy_dir, small_dir, tiny_slices
):
    for data_dir in (messy_dir, small_dir):
        risk_factors = to_pandas(training.coded_history_risk_factors(spark, data_dir))
        risk_factors = risk_factors.set_index(["source_table", "code"])
        codes = run_sql(data_dir, training_sql.CODES_OF_ADMISSIONS).to_pandas()
        labels = load_modeling_table(data_dir)["readmitted_30"]
        code_indicators = pd.crosstab(
            codes["id"], [codes["source_table"], codes["code"]]
        )
        x, y = (
            code_indicators.reindex(labels.index, fill_value=0).to_numpy(),
            labels.to_numpy(),
        )
        design_matrix, weights = np.column_stack([np.ones(len(y)), x]), len(y) / (
            2 * np.bincount(y)[y]
        )

        assert len(risk_factors) == design_matrix.shape[1]
        risk_factors = risk_factors.loc[
            [("intercept", "intercept"), *code_indicators.columns]
        ]
        assert (
            risk_factors["index_admissions"].tolist()
            == design_matrix.sum(axis=0).tolist()
        )
        assert risk_factors["readmissions"].tolist() == (y @ design_matrix).tolist()
        actual_loss, optimal_loss = (
            weights @ np.logaddexp(0, (1 - 2 * y) * (design_matrix @ beta))
            + beta[1:] @ beta[1:] / 2
            for beta in (
                risk_factors["coefficient"].to_numpy(),
                fit_newton_logistic(x, y, weights, 1.0),
            )
        )
        assert actual_loss == pytest.approx(optimal_loss, rel=1e-6)


def test_study_raises_on_single_class_or_missing_input(spark, tmp_path):
    yearly_visits = [
        make_visit(f"e{n}", "p", f"201{n}-01-01", f"201{n}-01-02") for n in range(10)
    ]
    data_dir = write_hospital_tables(tmp_path, encounters=yearly_visits)
    with pytest.raises(ValueError, match="both labels"):
        study.readmission_study(spark, data_dir)
    (tmp_path / "observations.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="observations"):
        study.readmission_study(spark, data_dir)


def test_logistic_scores_match_reference_fit_on_training_set(spark, messy_dir):
    scored_df = to_pandas(
        training.logistic_regression_scores(spark, messy_dir)
    ).set_index("id")
    modeling_df = load_modeling_table(messy_dir)
    expected = fit_balanced_logistic(modeling_df.drop(scored_df.index), FEATURES)(
        modeling_df.loc[scored_df.index]
    )
    np.testing.assert_allclose(scored_df["score"], expected, atol=1e-3)
    assert (scored_df["prediction"] == (scored_df["score"] >= 0.5)).all()


def test_risk_factors_reproduce_reference_fit(spark, messy_dir):
    terms = to_pandas(training.logistic_risk_factors(spark, messy_dir)).set_index(
        "term"
    )
    modeling_df = load_modeling_table(messy_dir)
    feature_terms = terms.loc[list(FEATURES)]
    standardized = (
        modeling_df[list(FEATURES)] - feature_terms["mean"]
    ) / feature_terms["divisor"]
    scores = sigmoid(
        terms.at["intercept", "coefficient"]
        + standardized @ feature_terms["coefficient"]
    )
    np.testing.assert_allclose(
        scores, fit_balanced_logistic(modeling_df, FEATURES)(modeling_df), atol=1e-3
    )
    np.testing.assert_allclose(terms["odds_ratio"], np.exp(terms["coefficient"]))


def test_random_forest_scores_test_set_and_ranks_top_ten_features(
    spark, medium_dir, small_dir
):
    scored_df = to_pandas(training.random_forest_scores(spark, medium_dir))
    assert (
        0.65 < pairwise_roc_auc(scored_df["readmitted_30"], scored_df["score"]) < 0.95
    )
    ranks, names, importances = zip(
        *to_sorted_tuples(training.forest_top_features(spark, small_dir))
    )
    assert ranks == tuple(range(1, 11)) and set(names) < set(FEATURES)
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 10 / 17 <= sum(importances) <= 1
    )


def test_grid_search_evaluates_only_best_model_on_test_set(spark, small_dir):
    results = to_pandas(
        training.grid_search_logistic(spark, small_dir, grid=(0.1, 0.01))
    )
    assert sorted(results["c"]) == [0.01, 0.1]
    has_best_auc = results["mean_roc_auc"] == results["mean_roc_auc"].max()
    assert results["is_best"].equals(has_best_auc)
    assert results["test_roc_auc"].notna().equals(has_best_auc)


def test_grouped_validation_excludes_test_patients_from_training(
    spark, messy_dir, tmp_path
):
    scored_df = to_pandas(
        training.patient_grouped_validation(spark, messy_dir, str(tmp_path))
    )
    scored_df = scored_df.set_index("id")
    patient_splits = scored_df.groupby("patient")["split"].agg(set)
    assert (patient_splits.map(len) == 1).all()
    assert (patient_splits == {"test"}).sum() == -(-len(patient_splits) // 5)

    modeling_df = load_modeling_table(messy_dir).loc[scored_df.index]
    expected = fit_balanced_logistic(
        modeling_df[scored_df["split"] == "train"], FEATURES
    )(modeling_df)
    np.testing.assert_allclose(scored_df["score"], expected, atol=1e-3)
    published_aucs = read_published(spark, str(tmp_path))["split_areas"].select(
        "split", "roc_auc"
    )
    assert to_sorted_tuples(published_aucs) == [
        (
            split,
            pytest.approx(
                pairwise_roc_auc(split_df["readmitted_30"], split_df["score"])
            ),
        )
        for split, split_df in scored_df.groupby("split")
    ]


def test_backtest_uses_only_point_in_time_data(spark, messy_dir):
    query = f"""
    SELECT m.* REPLACE (conditions_so_far AS total_conditions,
                        medications_so_far AS total_medications,
                        polypharmacy_so_far AS polypharmacy), start_time, stop_time
    FROM ({preparation_sql.MODELING_TABLE}) m
    JOIN ({features_sql.POINT_IN_TIME_TOTALS}) USING (id) JOIN encounters USING (id)
    """
    modeling_df = run_sql(messy_dir, query).to_pandas()
    expected = []
    for year in (2022, 2023, 2024):
        cutoff = datetime(year, 1, 1) - timedelta(days=31)
        train_df = modeling_df[
            (modeling_df["start_time"] <= cutoff) & (modeling_df["stop_time"] <= cutoff)
        ]
        test_df = modeling_df[modeling_df["start_time"].dt.year == year]
        roc_auc = pairwise_roc_auc(
            test_df["readmitted_30"], fit_balanced_logistic(train_df, FEATURES)(test_df)
        )
        counts = [
            n
            for split_df in (train_df, test_df)
            for n in (len(split_df), split_df["readmitted_30"].sum())
        ]
        expected.append((year, *counts, pytest.approx(roc_auc, abs=0.005)))
    assert to_sorted_tuples(training.temporal_backtest(spark, messy_dir)) == expected


def test_batch_and_streaming_scoring_use_same_saved_model(spark, messy_dir, tmp_path):
    batch_result = training.score_latest_admissions(spark, messy_dir, str(tmp_path))
    stream_result = streams.stream_discharge_scoring(spark, messy_dir, str(tmp_path))

    admissions = build_admission_features(read_clinical_tables(spark, messy_dir))
    expected = Scorer.load(spark, str(tmp_path / "model")).score(admissions)
    assert batch_result.count() == admissions.select("patient").distinct().count()
    assert_same_table(
        batch_result, expected.where("is_last").select(*batch_result.columns)
    )
    assert_same_table(
        stream_result,
        expected.where("stop_time IS NOT NULL").select(*stream_result.columns),
    )
