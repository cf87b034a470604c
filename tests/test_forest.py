"""Test block-based random forest training on binned features against MLlib."""

import math
from functools import partial
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier

from bounceback.models import forest
from bounceback.models.deployment import Scorer
from bounceback.models.trees import fit_forest
from bounceback.workspace import materialize
from tests.support import to_pandas

FEATURE_COLUMNS = ("signal", "helper", "sparse", "constant")
fit = partial(fit_forest, features=FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def large(spark):
    df = spark.range(520_000, numPartitions=4).selectExpr(
        "id",
        "randn(1) AS signal",
        "int(rand(20) * 4) + 1 AS helper",
        "if(rand(300) < 0.7, 0, bigint(rand(4000) * 90)) AS sparse",
        "0D AS constant",
    )
    label_expr = (
        "int(rand(50000) < 1 / (1 + exp(2 - signal - helper / 3 - sparse / 50)))"
    )
    return materialize(df.selectExpr("*", f"{label_expr} AS readmitted_30"))


@pytest.fixture(scope="module")
def part(large):
    return materialize(large.where("id < 30000"))


def fit_in_blocks(df, **options):
    with mock.patch("bounceback.models.trees._MIN_FOREST_ROWS_IN_BLOCKS", 0):
        return fit(df, **options)


def predict_scores(model, df):
    return to_pandas(model.score(df)).sort_values("id")["score"].to_numpy()


def test_large_input_uses_block_training_independent_of_parallelism(large, part):
    scores_per_run = []
    for cores in (1, 5):
        with (
            mock.patch.object(SparkContext, "defaultParallelism", cores),
            mock.patch.object(
                RandomForestClassifier, "fit", side_effect=AssertionError("by row")
            ),
        ):
            model = fit(large.repartition(cores), trees=5, depth=4)
        scores_per_run.append(predict_scores(model, part).tolist())
    assert scores_per_run[0] == scores_per_run[1]
    assert (
        len(model.ensemble.trees),
        max(tree.depth for tree in model.ensemble.trees),
    ) == (5, 4)


def test_block_training_matches_mllib_with_sampling_disabled(part, monkeypatch):
    def make_deterministic_classifier(**options):
        return RandomForestClassifier(
            **options | {"featureSubsetStrategy": "4"}, bootstrap=False
        )

    monkeypatch.setattr(
        "bounceback.models.trees.RandomForestClassifier", make_deterministic_classifier
    )
    model = fit_in_blocks(part, trees=2, depth=7)
    expected = fit(part, trees=2, depth=7)
    assert model.ensemble.totalNumNodes == expected.ensemble.totalNumNodes > 50
    np.testing.assert_allclose(
        predict_scores(model, part), predict_scores(expected, part), rtol=0, atol=1e-12
    )
    importances = [
        fitted.ensemble.featureImportances.toArray() for fitted in (model, expected)
    ]
    np.testing.assert_allclose(*importances, rtol=0, atol=1e-12)


def test_block_model_matches_mllib_within_seed_variation_and_round_trips(
    spark, part, tmp_path
):
    model = fit_in_blocks(part, depth=5)
    expected, reseeded = (
        predict_scores(fit(part, depth=5, seed=seed), part) for seed in (42, 7)
    )
    assert (
        abs(predict_scores(model, part) - expected).mean()
        < 1.5 * abs(reseeded - expected).mean()
    )

    Scorer(model, spark.range(1)).save(str(tmp_path))
    reloaded = Scorer.load(spark, str(tmp_path)).model
    assert (
        predict_scores(reloaded, part).tolist() == predict_scores(model, part).tolist()
    )


def test_samples_bootstrap_per_tree_and_feature_subset_per_node():
    estimator = RandomForestClassifier(maxDepth=10, featureSubsetStrategy="4", seed=-1)
    sampling_plans = [
        forest._build_sampling_plan(tree_index, 17, estimator)
        for tree_index in range(100)
    ]
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    bootstrap_counts = np.array(
        [
            forest._compute_bootstrap_counts(hashes, plan.factor)
            for plan in sampling_plans
        ]
    )

    poisson_pmf = [math.exp(-1) / math.factorial(k) for k in range(6)]
    np.testing.assert_allclose(
        np.bincount(bootstrap_counts.ravel())[:6] / bootstrap_counts.size,
        poisson_pmf,
        atol=1e-3,
    )
    np.testing.assert_allclose(np.corrcoef(bootstrap_counts), np.eye(100), atol=0.02)

    feature_subsets = np.sort(np.concatenate([plan.tried for plan in sampling_plans]))
    assert feature_subsets.shape == (102_400, 4) and np.diff(feature_subsets).all()
    np.testing.assert_allclose(
        np.bincount(feature_subsets.ravel()) / len(feature_subsets),
        [4 / 17] * 17,
        atol=0.01,
    )
