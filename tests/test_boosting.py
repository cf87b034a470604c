"""Test block-based gradient boosting on binned features against MLlib."""

from unittest import mock

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import GBTClassifier

from bounceback.models import boosting, shapley
from bounceback.models.trees import fit_boosted
from bounceback.workspace import materialize
from tests.support import to_pandas

FEATURE_COLUMNS = ("signal", "helper", "sparse", "constant")


@pytest.fixture(scope="module")
def large(spark):
    df = spark.range(160_000, numPartitions=4).selectExpr(
        "id",
        "randn(1) AS signal",
        "int(rand(2) * 4) + 1 AS helper",
        "if(rand(30) < 0.7, 0, bigint(rand(400) * 90)) AS sparse",
        "0.1D AS constant",
    )
    label_expr = (
        "int(rand(5000) < 1 / (1 + exp(2 - signal - helper / 3 - sparse / 50)))"
    )
    return materialize(df.selectExpr("*", f"{label_expr} AS readmitted_30"))


def predict_scores(model, df):
    return to_pandas(model.score(df)).sort_values("id")["score"].to_numpy()


def test_large_input_uses_block_training_and_matches_mllib(large, monkeypatch):
    with mock.patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("fitted row by row")
    ):
        model = fit_boosted(large, trees=12, seed=7, features=FEATURE_COLUMNS)
    monkeypatch.setattr("bounceback.models.trees._MIN_ROWS_IN_BLOCKS", 10**9)
    expected = fit_boosted(large, trees=12, seed=7, features=FEATURE_COLUMNS)

    np.testing.assert_allclose(
        predict_scores(model, large), predict_scores(expected, large), rtol=0, atol=1e-9
    )
    importances, contributions = [], []
    for fitted in (model, expected):
        shap_values = to_pandas(shapley.explain(fitted, large.where("id < 20")))
        contributions.append(shap_values.sort_values(["id", "feature"])["contribution"])
        importances.append(fitted.ensemble.featureImportances.toArray())
    np.testing.assert_allclose(*importances, atol=1e-9)
    np.testing.assert_allclose(*contributions, atol=1e-9)


def test_block_training_is_independent_of_parallelism(large, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 30_000)
    scores_per_run = []
    for cores in (1, 5):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            model = fit_boosted(
                large.repartition(cores), trees=3, features=FEATURE_COLUMNS
            )
        scores_per_run.append(predict_scores(model, large).tolist())
    assert scores_per_run[0] == scores_per_run[1]


def test_blocks_are_recached_periodically_without_changing_scores(large, monkeypatch):
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        model = fit_boosted(large, trees=12, depth=2, features=FEATURE_COLUMNS)
    assert [call.args[0].is_cached for call in persist_spy.call_args_list] == [
        False
    ] * 3

    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 4)
    expected = fit_boosted(large, trees=12, depth=2, features=FEATURE_COLUMNS)
    assert (
        predict_scores(model, large).tolist()
        == predict_scores(expected, large).tolist()
    )


def test_small_aggregation_uses_single_partition(large):
    with mock.patch.object(
        boosting, "sum_over", wraps=boosting.sum_over
    ) as sum_over_spy:
        fit_boosted(large, trees=1, depth=2, features=FEATURE_COLUMNS)
    assert [
        call.args[0].getNumPartitions() for call in sum_over_spy.call_args_list
    ] == [1, 1]
