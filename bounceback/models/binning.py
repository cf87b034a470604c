"""Discretize features into the same bins as MLlib's trees, using one byte per value."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

_BINS = 32
_BIN_EDGE_SAMPLE_ROWS = 10_000
_MAX_ROWS_PER_TASK = 4_000_000

# A larger-than-expected sample can produce one extra bin.
MAX_BINS = _BINS + 1


def compute_bin_edges(
    examples: DataFrame,
    n_rows: int,
    seed: int,
    n_positives: int = 0,
    weights: Sequence[float] = (1, 1),
) -> list[np.ndarray]:
    """Compute each feature's bin edges from the same rows that MLlib samples with ``seed``.

    ``examples`` must have ``n_rows`` rows in their seeded partitioning and order, with the feature
    columns followed by the label. ``n_positives`` is required if the class ``weights`` differ.
    """
    spark = examples.sparkSession
    fraction = min(1.0, _BIN_EDGE_SAMPLE_ROWS / n_rows)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = examples._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, examples._jdf.schema()), spark
    )
    *features, labels = (values.to_numpy() for values in sample_df.toArrow().columns)
    sample_weights = np.where(labels == 1, weights[1], weights[0])
    expected_weight = fraction * (
        (n_rows - n_positives) * weights[0] + n_positives * weights[1]
    )
    return [
        _compute_feature_bin_edges(values, sample_weights, expected_weight)
        for values in features
    ]


def bin_features(
    features: Sequence[np.ndarray], borders: Sequence[np.ndarray]
) -> np.ndarray:
    """Return bin indices as an array of shape (n_features, n_rows)."""
    return np.array(list(map(np.searchsorted, borders, features)), np.uint8)


def repartition_evenly(
    examples: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Repartition evenly to one partition per core, subject to the min and max rows per task."""
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(
        max(
            min(math.ceil(n_rows / min_rows_per_task), n_cores),
            math.ceil(n_rows / _MAX_ROWS_PER_TASK),
        )
    )


def _compute_feature_bin_edges(
    sample: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return the midpoints that split ``sample`` into bins of roughly equal weight.

    The value zero is assigned whatever weight is needed to reach ``expected_weight``.
    """
    values, inverse_indices = np.unique(
        sample[sample != 0].astype(float), return_inverse=True
    )
    counts = np.bincount(inverse_indices, weights[sample != 0])
    if (zero_weight := expected_weight - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    cumulative_weights = np.cumsum(counts).tolist()
    target = expected_weight / _BINS
    edges = []
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            edges.append(midpoint)
            target += expected_weight / _BINS
    return np.array(edges)
