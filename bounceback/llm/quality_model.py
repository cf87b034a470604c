"""A quality classifier: kernel ridge regression on text statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are summed per partition, aggregated by Spark and solved as one small system. They are tracked per
fold, so out-of-fold scores for calibration need no extra training passes. All labelled rows are
used, and the data collected to the driver does not grow with the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.tasks import map_texts
from bounceback.llm.text_statistics import (
    STATISTICS,
    to_matrix,
    measure,
    compute_text_statistics,
)
from bounceback.operators.skew import skew_aware_join
from bounceback.workspace import materialize

_FOLDS = 4
_STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Features approximating the kernel ``exp(-distance^2 / (2 bandwidth^2))``, plus a bias."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, count: int, bandwidth: float, seed: int) -> "FourierFeatures":
        """Sample ``count`` frequencies, each producing a cosine and a sine feature."""
        return cls(
            np.random.default_rng(seed).normal(
                0, 1 / bandwidth, (len(STATISTICS), count)
            )
        )

    @property
    def size(self) -> int:
        """The number of features, the last of which is the constant 1."""
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration curve from scores to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> pa.Array:
        """Return the probability of label 1 for each row of statistics."""
        raw_scores = self.features.of(statistics) @ self.weights
        return pa.array(
            np.interp(raw_scores, self.ridge_scores, self.probabilities).round(6)
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` so that the texts are read only once.

    Returns one row per input row, including duplicates and null ids. Texts are never truncated,
    and null text is treated as empty. Other input columns are ignored.
    """
    return materialize(
        docs.select("doc_id", compute_text_statistics("text").alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    frequencies: int = 128,
    bandwidth: float = 0.6,
    penalty: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit a quality model on the output of ``compute_document_statistics``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels and labels with null or unknown
    ids are ignored, and multiple labels for one id are averaged. With only one class, the model
    always predicts that class; with no labels, it always predicts 0.5.
    """
    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("target")).dropna()
    fold = F.pmod(F.xxhash64("statistics", F.lit(seed)), F.lit(_FOLDS)).alias("fold")
    examples = materialize(
        skew_aware_join(doc_stats, materialize(targets), "doc_id").select(
            "statistics", "target", fold
        )
    )
    features = FourierFeatures.draw(frequencies, bandwidth, seed)
    if examples.isEmpty():
        return QualityModel(
            features, np.zeros(features.size), np.zeros(1), np.full(1, 0.5)
        )

    per_fold = _build_normal_equations(examples, features)
    total = per_fold.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, penalty) for held_out in per_fold]
    )
    curve = fit_isotonic_curve(
        *_aggregate_targets_by_score(examples, features, out_of_fold_weights)
    )
    return QualityModel(features, _solve_ridge(total, penalty), *curve)


def score_document_statistics(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, for each input row."""

    def predict_probability(statistics: pa.Array) -> pa.Array:
        return model.probability(to_matrix(statistics))

    score = F.arrow_udf(predict_probability, "double")("statistics")
    return doc_stats.select("doc_id", score.alias("score"))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Compute the quality score directly from ``text``, for filtering documents without a join."""
    return map_texts(text, lambda texts: model.probability(measure(texts)), "double")


def fit_isotonic_curve(
    scores: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending ``scores``; return each pool's mean score and target.

    Interpolating between pool centres rather than pool edges puts the decision boundary midway
    between two cleanly separated classes.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, sums, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, target_sums, sizes = np.array(pools).T
    return score_sums / sizes, target_sums / sizes


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the per-fold matrix ``Z'[Z y]`` for features ``Z`` and targets ``y``."""
    shape = (_FOLDS, features.size, features.size + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            statistics = to_matrix(batch["statistics"])
            targets = batch["target"].to_numpy()
            for fold in range(_FOLDS):
                in_fold = batch["fold"].to_numpy() == fold
                design_matrix = features.of(statistics[in_fold])
                sums[fold] += design_matrix.T @ np.column_stack(
                    [design_matrix, targets[in_fold]]
                )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _aggregate_targets_by_score(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin out-of-fold scores over [-1, 2] and return each bin's score, target sum and count."""

    def assign_score_bins(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = (
            features.of(to_matrix(statistics)) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.rint(raw_scores.clip(-1, 2) * _STEPS_PER_UNIT).astype(np.int64)
        )

    histogram = (
        examples.groupBy(
            F.arrow_udf(assign_score_bins, "long")("statistics", "fold").alias("step")
        )
        .agg(F.sum("target"), F.count("*"))
        .toArrow()
        .sort_by("step")
    )
    bins, sums, counts = (column.to_numpy() for column in histogram.columns)
    return bins / _STEPS_PER_UNIT, sums, counts
