"""Exact Shapley (SHAP) feature contributions to a boosted model's log odds.

Uses the path-dependent definition (Lundberg, Erion and Lee, 2018): when a feature is excluded, both
branches are weighted by their fraction of training rows. Each leaf defines a cooperative game among
the features on its path, and a row's Shapley values depend only on which path conditions it meets.
Values are computed only for the patterns present in each batch, so deep trees remain tractable.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.rows import stack_rows
from bounceback.models.trees import TreeModel
from bounceback.sources import files
from bounceback.workspace import make_temp_path


class _Condition(NamedTuple):
    """A path condition ``low < value <= high`` and the fraction of training rows that followed it."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    log_odds: float
    path: Mapping[int, _Condition]


def explain(model: TreeModel, df: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per ``key`` and feature, with the feature's value and ``contribution``.

    For each input row, the contributions and ``base_log_odds`` sum to the log odds of its ``score``.
    """
    spark = df.sparkSession
    leaves = _extract_leaves(spark, model.ensemble)
    base_log_odds = sum(
        leaf.log_odds * np.prod([c.share for c in leaf.path.values()])
        for leaf in leaves
    )
    broadcast_leaves = spark.sparkContext.broadcast(
        [
            (leaf.log_odds, list(leaf.path), np.array(list(leaf.path.values())))
            for leaf in leaves
            if leaf.path
        ]
    )
    contributions_udf = F.pandas_udf(
        _build_explainer(broadcast_leaves), "array<double>"
    )
    feature_rows = stack_rows(
        {
            "feature": name,
            "feature_value": F.col(name).cast("double"),
            "contribution": F.col("contributions")[index],
        }
        for index, name in enumerate(model.features)
    )
    return (
        model.score(df)
        .withColumn("contributions", contributions_udf(F.struct(*model.features)))
        .select(
            key,
            feature_rows,
            F.lit(float(base_log_odds)).alias("base_log_odds"),
            "score",
        )
    )


def _extract_leaves(
    spark: SparkSession, ensemble: GBTClassificationModel
) -> list[_Leaf]:
    """Read all leaves from the serialized ensemble, doubling MLlib's margins to get log odds."""
    model_path = make_temp_path(spark)
    ensemble.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(files.join(model_path, "data")).collect()
    }
    weights = ensemble.treeWeights

    def iter_leaves(
        tree_id: int, node: Row, path: Mapping[int, _Condition]
    ) -> Iterator[_Leaf]:
        if node.leftChild < 0:
            yield _Leaf(2 * weights[tree_id] * node.prediction, path)
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = path.get(feature, _Condition())
        for child, bounds in (
            (nodes[tree_id, node.leftChild], (low, min(high, threshold))),
            (nodes[tree_id, node.rightChild], (max(low, threshold), high)),
        ):
            child_condition = _Condition(
                *bounds, fraction * child.rawCount / node.rawCount
            )
            yield from iter_leaves(tree_id, child, {**path, feature: child_condition})

    return [
        leaf
        for tree_id in range(len(weights))
        for leaf in iter_leaves(tree_id, nodes[tree_id, 0], {})
    ]


def _build_explainer(
    broadcast_leaves: Broadcast,
) -> Callable[[pd.DataFrame], pd.Series]:
    """Build a function that sums Shapley values over all leaves.

    The function is self-contained, so executors do not need this package installed.
    """

    def compute_shapley_values(
        satisfied: np.ndarray, fractions: np.ndarray, quadrature: tuple
    ) -> np.ndarray:
        """Return each path feature's Shapley value for each pattern of ``satisfied`` conditions.

        The value function is a product of one factor per feature, so a Shapley value is the integral
        of a polynomial along the diagonal (Owen, 1972). Gauss-Legendre quadrature evaluates it exactly.
        """
        points, weights = quadrature
        factors = fractions + (points[:, np.newaxis, np.newaxis] + 1) / 2 * (
            satisfied - fractions
        )
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        return (satisfied - fractions) * np.tensordot(
            weights / 2, leave_one_out, axes=1
        )

    def compute_contributions(batch: pd.DataFrame) -> pd.Series:
        values = np.ascontiguousarray(batch.to_numpy(dtype=float).T)
        totals = np.zeros_like(values)
        path_lengths = {len(features) for _, features, _ in broadcast_leaves.value}
        quadratures = {
            length: np.polynomial.legendre.leggauss(length // 2 + 1)
            for length in path_lengths
        }
        for log_odds, features, conditions in broadcast_leaves.value:
            bitmasks = np.zeros(len(batch), dtype=np.int64)
            for feature, (low, high, _) in zip(features, conditions):
                bitmasks = 2 * bitmasks + (
                    (values[feature] > low) & (values[feature] <= high)
                )
            pattern_indices, patterns = pd.factorize(bitmasks)
            satisfied = patterns >> np.arange(len(features))[::-1, np.newaxis] & 1
            shap_values = log_odds * compute_shapley_values(
                satisfied, conditions[:, 2:], quadratures[len(features)]
            )
            for feature, contributions in zip(features, shap_values):
                totals[feature] += contributions[pattern_indices]
        return pd.Series(list(totals.T))

    return compute_contributions
