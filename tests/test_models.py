"""Test model training, validation, persistence and explanation on synthetic data with a known signal."""

import math
import threading
from functools import partial
from itertools import combinations
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently
from bounceback.models import shapley, validation
from bounceback.models.deployment import Scorer
from bounceback.models.logistic import fit_logistic
from bounceback.models.trees import fit_boosted, fit_forest
from bounceback.operators.encoding import fit_category_codes
from bounceback.operators.features import build_admission_features
from bounceback.operators.splitting import (
    assign_stratified_folds,
    stratified_split,
    get_train_and_test,
)
from bounceback.sources.tables import read_clinical_tables
from bounceback.workspace import materialize
from tests.support import (
    fit_balanced_logistic,
    pairwise_roc_auc,
    settings,
    sigmoid,
    to_pandas,
    to_sorted_tuples,
)

FEATURE_COLUMNS = ("signal", "helper", "noise", "constant")
logistic = partial(fit_logistic, features=FEATURE_COLUMNS)
forest = partial(fit_forest, trees=20, depth=4, features=FEATURE_COLUMNS)
boosted = partial(fit_boosted, trees=4, depth=4, features=FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "id": np.arange(1500),
            "signal": rng.normal(50, 10, 1500),
            "helper": rng.integers(0, 4, 1500),
            "noise": rng.integers(0, 7, 1500),
            "constant": 0.1,
        }
    )
    probabilities = sigmoid((pdf["signal"] - 62) / 5 + pdf["helper"] / 2)
    pdf["readmitted_30"] = (rng.random(1500) < probabilities).astype("int32")
    return stratified_split(
        materialize(spark.createDataFrame(pa.Table.from_pandas(pdf)))
    )


@pytest.mark.parametrize("c", [0.001, 1.0])
@pytest.mark.parametrize(
    ("steps", "error"), [(25, 1e-8), (1, 1e-4)], ids=["newton", "fallback"]
)
def test_logistic_scores_match_reference_solver(planted, c, steps, error):
    train, test = get_train_and_test(planted)
    scored = to_pandas(logistic(train, c=c, newton_steps=steps).score(test))
    expected = fit_balanced_logistic(to_pandas(train), FEATURE_COLUMNS, c)(scored)
    np.testing.assert_allclose(scored["score"], expected, atol=error)


def test_regularized_logistic_converges_on_separable_data(planted):
    separable = planted.withColumn("readmitted_30", (F.col("helper") > 2).cast("int"))
    scored = to_pandas(logistic(separable, c=10.0).score(separable))
    expected = fit_balanced_logistic(scored, FEATURE_COLUMNS, c=10.0)(scored)
    np.testing.assert_allclose(scored["score"], expected, atol=1e-8)


@pytest.mark.parametrize("fitter", [forest, boosted], ids=["forest", "boosted"])
def test_tree_models_learn_signal_regardless_of_partitioning(spark, planted, fitter):
    train, test = get_train_and_test(planted)
    model = fitter(train)
    scored = to_pandas(model.score(test))
    assert scored["score"].between(0, 1).all()
    assert pairwise_roc_auc(scored["readmitted_30"], scored["score"]) > 0.8

    importances = to_sorted_tuples(model.top_features(spark))
    assert (importances[0][1], importances[-1][1:]) == ("signal", ("constant", 0.0))
    assert sum(row[2] for row in importances) == pytest.approx(1)

    refitted = fitter(train.repartition(5).sortWithinPartitions("noise"))
    assert to_sorted_tuples(refitted.score(test)) == to_sorted_tuples(model.score(test))


@pytest.mark.parametrize("fitter", [forest, boosted], ids=["forest", "boosted"])
def test_multi_partition_tree_training_is_independent_of_parallelism(
    spark, planted, fitter
):
    replicated = planted.withColumn(
        "copy", F.explode(F.lit(list(range(35))))
    ).withColumns(
        {"id": F.expr("id * 35 + copy"), "signal": F.expr("signal + copy / 7")}
    )
    train, scores = materialize(replicated), []
    for cores in (2, 5):
        with (
            mock.patch.object(SparkContext, "defaultParallelism", cores),
            settings(spark, {"spark.sql.shuffle.partitions": str(cores)}),
        ):
            scored = to_pandas(fitter(train.repartition(cores)).score(planted))
        scores.append(scored.sort_values("id")["score"].tolist())
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("large_from", "meet"), [(1500, False), (1501, True)])
def test_only_large_forests_are_trained_sequentially(
    spark, planted, monkeypatch, large_from, meet
):
    barrier = threading.Barrier(2, timeout=60 if meet else 3)

    def fake_fit(estimator, dataset):
        try:
            barrier.wait()
        except threading.BrokenBarrierError:
            return False
        return True

    monkeypatch.setattr("bounceback.models.trees._LARGE_FOREST_ROWS", large_from)
    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    models = map_concurrently(spark, lambda seed: forest(planted, seed=seed), [1, 2])
    assert [model.ensemble for model in models.values()] == [meet, meet]


def test_logistic_fit_raises_on_non_convergence(planted):
    with pytest.raises(RuntimeError, match="did not converge in 2 iterations"):
        logistic(planted, newton_steps=1, max_iterations=2)


def test_forest_is_class_weighted_but_boosted_model_is_not(planted):
    positive_rate = planted.agg(F.avg("readmitted_30")).first()[0]
    forest_mean, boosted_mean = (
        fit(planted).score(planted).agg(F.avg("score")).first()[0]
        for fit in (forest, boosted)
    )
    assert forest_mean > positive_rate + 0.07
    assert boosted_mean == pytest.approx(positive_rate, abs=0.05)


def test_fit_raises_on_single_class_input(planted):
    for fitter in (logistic, forest, boosted):
        with pytest.raises(ValueError, match="both labels"):
            fitter(planted.where("readmitted_30 = 0"))


def test_grid_search_matches_reference_implementation(planted):
    candidates = {
        "blind": partial(fit_logistic, features=["noise"]),
        "informed": logistic,
    }
    results = {
        row[0]: row[1:]
        for row in to_sorted_tuples(validation.grid_search(planted, candidates, 3))
    }

    def compute_auc(train, test, features):
        return pairwise_roc_auc(
            test["readmitted_30"], fit_balanced_logistic(train, features)(test)
        )

    train, test = get_train_and_test(planted)
    train_pdf = to_pandas(assign_stratified_folds(train, folds=3))
    for name, features in (("blind", ["noise"]), ("informed", FEATURE_COLUMNS)):
        aucs = [
            compute_auc(train_pdf.drop(fold.index), fold, features)
            for _, fold in train_pdf.groupby("fold")
        ]
        assert results[name][:3] == pytest.approx(
            (1200, np.mean(aucs), np.std(aucs)), abs=1e-4
        )
    assert results["blind"][3:] == (False, None)
    holdout_auc = compute_auc(train_pdf, to_pandas(test), FEATURE_COLUMNS)
    assert results["informed"][3:] == (True, pytest.approx(holdout_auc, abs=1e-4))


def test_trial_with_missing_class_reports_row_counts_and_null_auc(planted):
    trials = {7: validation.Trial(F.col("split") == "train", F.col("id") < 0)}
    (row,) = validation.run_trials(planted, {"logistic": logistic}, trials).collect()
    assert (row.trial, row.train_rows, row.test_rows, row.roc_auc) == (7, 1200, 0, None)


@pytest.mark.parametrize(
    "fitter", [fit_logistic, partial(fit_boosted, trees=2)], ids=["logistic", "boosted"]
)
def test_save_load_round_trip_preserves_scores(spark, messy_dir, tmp_path, fitter):
    tables = read_clinical_tables(spark, messy_dir)
    admissions = materialize(build_admission_features(tables))
    scorer = Scorer.fit(
        admissions, fit_category_codes(tables.encounters, tables.patients), fitter
    )
    scorer.save(str(tmp_path))
    reloaded = Scorer.load(spark, str(tmp_path))
    assert to_sorted_tuples(reloaded.score(admissions)) == to_sorted_tuples(
        scorer.score(admissions)
    )


def test_contributions_match_brute_force_shapley_values(spark, planted, tmp_path):
    model = boosted(planted)
    explanations = to_pandas(shapley.explain(model, planted.where("id < 25")))
    model.ensemble.save(str(tmp_path / "trees"))
    node_rows = spark.read.parquet(str(tmp_path / "trees" / "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    weights = model.ensemble.treeWeights

    def expected_prediction(tree_id, node_id, known_values):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        children = [node.leftChild, node.rightChild]
        feature = FEATURE_COLUMNS[node.split.featureIndex]
        if feature in known_values:
            goes_right = known_values[feature] > node.split.leftCategoriesOrThreshold[0]
            return expected_prediction(tree_id, children[int(goes_right)], known_values)
        counts = [nodes[tree_id, child].rawCount for child in children]
        return np.average(
            [expected_prediction(tree_id, child, known_values) for child in children],
            weights=counts,
        )

    def coalition_value(values, coalition):
        known_values = {name: values[name] for name in coalition}
        return 2 * sum(
            w * expected_prediction(tree_id, 0, known_values)
            for tree_id, w in enumerate(weights)
        )

    assert len(explanations) == 25 * len(FEATURE_COLUMNS)
    for _, explanation in explanations.groupby("id"):
        values = dict(zip(explanation["feature"], explanation["feature_value"]))
        log_odds = (
            explanation["base_log_odds"].iat[0] + explanation["contribution"].sum()
        )
        assert sigmoid(log_odds) == pytest.approx(explanation["score"].iat[0])
        for feature, contribution in zip(
            explanation["feature"], explanation["contribution"]
        ):
            other_features = [name for name in FEATURE_COLUMNS if name != feature]
            weighted_marginals = [
                (
                    coalition_value(values, (*coalition, feature))
                    - coalition_value(values, coalition)
                )
                / (len(FEATURE_COLUMNS) * math.comb(len(other_features), size))
                for size in range(len(FEATURE_COLUMNS))
                for coalition in combinations(other_features, size)
            ]
            assert contribution == pytest.approx(sum(weighted_marginals), abs=1e-9)
