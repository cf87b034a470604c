"""Random forest and gradient-boosted tree MLlib models, trained on unscaled features."""

import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.models import boosting, forest
from bounceback.models.base import LabelCounts, RiskModel
from bounceback.models.binning import compute_bin_edges
from bounceback.operators.cohort import LABEL
from bounceback.operators.features import FEATURES
from bounceback.operators.ranking import top_k
from bounceback.operators.splitting import SEED, balanced_class_weight
from bounceback.workspace import get_shared_folder, create_literal_table

# Training runs hundreds of short stages, so each task needs enough rows to amortize its startup.
# A forest processes all its trees in each stage, so it needs fewer rows per task.
_MIN_ROWS_PER_FOREST_TASK = 8_000
_MIN_ROWS_PER_BOOSTING_TASK = 25_000
_MAX_SMALL_TASKS = 64
_MAX_ROWS_PER_TASK = 1_000_000

# Below this row count, boosting passes are too short to amortize Python task startup.
_MIN_ROWS_IN_BLOCKS = 150_000

# Weights quantized to this step sum exactly, so results do not depend on task order.
_WEIGHT_STEP = 2.0**-16

# MLlib caches each row's bootstrap counts and node IDs for all trees. One large forest already
# saturates the cluster, so concurrent fits would only evict each other's cached data.
_LARGE_FOREST_ROWS = _MAX_SMALL_TASKS * _MIN_ROWS_PER_FOREST_TASK
_large_forest_lock = threading.Lock()

# Large forests use the block-based implementation unless they exceed its leaf limit.
_MIN_FOREST_ROWS_IN_BLOCKS = _LARGE_FOREST_ROWS


@dataclass(frozen=True)
class TreeModel(RiskModel):
    """A fitted tree ensemble and its ordered feature names."""

    ensemble: RandomForestClassificationModel | GBTClassificationModel
    features: Sequence[str]

    def top_features(self, spark: SparkSession, k: int = 10) -> DataFrame:
        """Return the top ``k`` features by impurity-based importance."""
        importance_rows = zip(
            self.features, self.ensemble.featureImportances.toArray().tolist()
        )
        importances = create_literal_table(
            spark, list(importance_rows), "feature string, importance double"
        )
        return top_k(importances, [F.desc("importance"), F.asc("feature")], k)

    def _with_score(self, df: DataFrame) -> DataFrame:
        scored = self.ensemble.transform(
            df.withColumn("features", _assemble_feature_vector(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def fit_forest(
    train: DataFrame,
    trees: int = 100,
    depth: int = 10,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Fit a class-weighted random forest that samples sqrt(feature count) features per node."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=str(math.isqrt(len(features))),
        weightCol="weight",
        cacheNodeIds=True,
        seed=seed,
    )
    counts = LabelCounts.of(train)
    partitioned = _repartition_deterministically(
        train, counts, _MIN_ROWS_PER_FOREST_TASK
    )
    if (
        counts.rows >= _MIN_FOREST_ROWS_IN_BLOCKS
        and trees < trees * 2**depth <= forest.MAX_LEAVES
    ):
        weights = _compute_class_weights(counts)
        input_cols = [*features, LABEL]
        bin_edges = compute_bin_edges(
            partitioned.select(input_cols), counts.rows, seed, counts.positives, weights
        )
        examples = train.select("id", *input_cols)
        return TreeModel(
            forest.fit_forest_classifier(
                examples, counts.rows, bin_edges, weights, estimator
            ),
            features,
        )
    with _large_forest_lock if counts.rows >= _LARGE_FOREST_ROWS else nullcontext():
        return TreeModel(
            estimator.fit(_build_examples(partitioned, features, counts)), features
        )


def fit_boosted(
    train: DataFrame,
    trees: int = 100,
    depth: int = 5,
    rate: float = 0.1,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Fit gradient-boosted trees with log loss, without class weights so scores stay calibrated."""
    estimator = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed)
    counts = LabelCounts.of(train)
    partitioned = _repartition_deterministically(
        train, counts, _MIN_ROWS_PER_BOOSTING_TASK
    )
    if counts.rows >= _MIN_ROWS_IN_BLOCKS and 0 < depth <= boosting.MAX_DEPTH:
        bin_edges = compute_bin_edges(
            partitioned.select(*features, LABEL), counts.rows, seed
        )
        ensemble = boosting.fit_gbt_classifier(
            train.select(*features, LABEL), counts.rows, bin_edges, estimator
        )
    else:
        ensemble = estimator.fit(_build_examples(partitioned, features, counts))
    return TreeModel(ensemble, features)


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    """Build a feature vector without categorical metadata, so trees treat the codes as ordinal."""
    return array_to_vector(F.array(*features))


def _repartition_deterministically(
    train: DataFrame, counts: LabelCounts, min_rows_per_task: int
) -> DataFrame:
    """Repartition and sort the training rows so that their layout depends only on their IDs.

    MLlib seeds its sampling per partition, so partitioning must not depend on the storage layout or
    cluster size. Registering the shared folder lets MLlib use it as the checkpoint directory.
    """
    get_shared_folder(train.sparkSession)
    num_partitions = max(
        min(math.ceil(counts.rows / min_rows_per_task), _MAX_SMALL_TASKS),
        math.ceil(counts.rows / _MAX_ROWS_PER_TASK),
    )
    return train.repartition(num_partitions, "id").sortWithinPartitions("id")


def _compute_class_weights(counts: LabelCounts) -> list[float]:
    """Return the balanced class weights for labels 0 and 1."""
    return [
        round(balanced_class_weight(counts.rows, class_count) / _WEIGHT_STEP)
        * _WEIGHT_STEP
        for class_count in (counts.rows - counts.positives, counts.positives)
    ]


def _build_examples(
    df: DataFrame, features: Sequence[str], counts: LabelCounts
) -> DataFrame:
    negative_weight, positive_weight = _compute_class_weights(counts)
    return df.select(
        _assemble_feature_vector(features).alias("features"),
        F.col(LABEL).alias("label"),
        F.when(F.col(LABEL) == 1, positive_weight)
        .otherwise(negative_weight)
        .alias("weight"),
    )
