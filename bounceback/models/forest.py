"""Histogram-based random forests for large tables, trained on blocks of binned features.

MLlib stores each row's bootstrap counts and node IDs for all trees, and updates the whole forest's
histograms row by row. This implementation stores one byte per feature plus a row hash that
determines the bootstrap counts, and processes each block one tree at a time. Each level needs one
shuffle of histograms keyed by tree. Counts are integers, so they are independent of partitioning.

Binning, Gini splits and leaf pruning match ``RandomForestClassifier``. Random sampling does not,
so the two forests differ as if they had been trained with different seeds.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.models.binning import bin_features, repartition_evenly
from bounceback.models.blocks import cached_blocks
from bounceback.models.ensembles import save_ensemble
from bounceback.workspace import create_literal_table

# Limit on ``trees * 2**depth``, since a task holds the histograms for a full level of every tree.
MAX_LEAVES = 2**19

_MIN_ROWS_PER_TASK = 100_000

# Inverse CDF of Poisson(1), evaluated at 2**16 evenly spaced probabilities.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_NODE_SCHEMA = (
    "treeID int, id int, weight0 double, weight1 double, rawCount long, gain double, "
    "leftChild int, rightChild int, featureIndex int, border double"
)
_NODE_DATA_EXPR = """struct(
    id, double(weight1 > weight0) AS prediction,
    2 * weight0 * weight1 / pow(weight0 + weight1, 2) AS impurity,
    array(weight0, weight1) AS impurityStats, rawCount, gain, leftChild, rightChild,
    struct(featureIndex, if(leftChild < 0, array(), array(border)) AS leftCategoriesOrThreshold,
           -1 AS numCategories) AS split
) AS nodeData"""

# Bin indices with shape (rows, features), labels and row hashes.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Tree(NamedTuple):
    """A tree as arrays indexed by node ID: the root is 1, and node n has children 2n and 2n + 1.

    A node is split if its gain is positive. ``sizes`` holds its sampled row counts per class.
    """

    features: np.ndarray
    last_left: np.ndarray
    gains: np.ndarray
    sizes: np.ndarray


class _SamplingPlan(NamedTuple):
    """A tree's hash multiplier for bootstrap sampling and its candidate features per node."""

    factor: np.uint64 | None
    tried: np.ndarray


def fit_forest_classifier(
    examples: DataFrame,
    num_rows: int,
    borders: Sequence[np.ndarray],
    weights: Sequence[float],
    settings: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Fit a random forest to ``examples``, whose columns are ``id``, the features, then the label.

    ``weights`` holds the two class weights. ``settings`` supplies the number of trees, maximum
    depth, feature subset size, bootstrap flag and seed.
    """
    seed = settings.getSeed()
    input_cols = examples.columns[1:]
    plans = [
        _build_sampling_plan(tree_id, len(borders), settings)
        for tree_id in range(settings.getNumTrees())
    ]
    num_nodes = 2 ** (settings.getMaxDepth() + 1)
    trees = [
        _Tree(
            *np.zeros((2, num_nodes), np.intp),
            np.zeros(num_nodes),
            np.zeros((num_nodes, 2), np.int64),
        )
        for _ in plans
    ]
    num_bins = 1 + max(map(len, borders))
    hashed = examples.select(
        *input_cols, F.xxhash64(F.lit(seed), *examples.columns).alias("_hash")
    )
    partitioned = repartition_evenly(hashed, num_rows, _MIN_ROWS_PER_TASK)
    with cached_blocks(partitioned, partial(_pack_block, borders=borders)) as blocks:
        for level in range(settings.getMaxDepth()):
            first_node = 2**level
            splits = [
                (tree.features[:first_node], tree.last_left[:first_node])
                for tree in trees
            ]
            best_splits = (
                blocks.mapPartitions(
                    partial(
                        _compute_level_histograms,
                        lots=plans,
                        splits=splits,
                        width=num_bins,
                    )
                )
                .reduceByKey(partial(np.add, dtype=np.int64), blocks.getNumPartitions())
                .mapValues(partial(_find_best_splits, weights=np.array(weights)))
            )
            for tree_id, level_splits in best_splits.collect():
                _record_level_splits(
                    trees[tree_id], plans[tree_id], first_node, *level_splits
                )

    node_rows = [
        (tree_id, *node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, weights, borders)
    ]
    model_path = save_ensemble(
        create_literal_table(examples.sparkSession, node_rows, _NODE_SCHEMA).selectExpr(
            "treeID", _NODE_DATA_EXPR
        ),
        weights=[1.0] * len(trees),
        model_class="classification.RandomForestClassificationModel",
        tree_class="classification.DecisionTreeClassificationModel",
        settings=settings,
        params=("numTrees", "featureSubsetStrategy", "bootstrap", "seed"),
        sizes={"numFeatures": len(borders), "numClasses": 2},
    )
    return RandomForestClassificationModel.load(model_path)


def _build_sampling_plan(
    tree_id: int, features: int, settings: RandomForestClassifier
) -> _SamplingPlan:
    rng = np.random.default_rng([settings.getSeed() % 2**64, tree_id])
    multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    permutations = rng.random((2 ** settings.getMaxDepth(), features)).argsort(axis=1)
    candidates = permutations[:, : int(settings.getFeatureSubsetStrategy())]
    downcast_candidates = candidates.astype(np.min_scalar_type(features))
    return _SamplingPlan(
        multiplier if settings.getBootstrap() else None, downcast_candidates
    )


def _pack_block(columns: list[np.ndarray], borders: Sequence[np.ndarray]) -> _Block:
    *features, labels, hashes = columns
    return (
        bin_features(features, borders).T.copy(),
        labels.astype(np.uint8),
        hashes.astype(np.uint64),
    )


def _compute_bootstrap_counts(
    hashes: np.ndarray, multiplier: np.uint64 | None
) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    if multiplier is None:
        return np.ones(len(hashes), np.uint8)
    return _POISSON_LOOKUP.take((hashes * multiplier >> np.uint64(48)).view(np.int64))


def _compute_level_histograms(
    blocks: Iterator[_Block],
    lots: Sequence[_SamplingPlan],
    splits: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's (tree ID, histograms) pairs for the level below each tree's ``splits``."""
    partition_blocks = list(blocks)
    for tree_id in range(len(lots) if partition_blocks else 0):
        total = sum(
            _compute_block_histograms(block, lots[tree_id], *splits[tree_id], width)
            for block in partition_blocks
        )
        yield tree_id, total.astype(np.min_scalar_type(int(total.max())))


def _compute_block_histograms(
    block: _Block,
    lots: _SamplingPlan,
    features: np.ndarray,
    split_bins: np.ndarray,
    width: int,
) -> np.ndarray:
    """Count a block's sampled rows by candidate feature, node, label and bin."""
    bins, labels, hashes = block
    first_node = len(features)
    split_bins = split_bins.astype(np.uint8)
    bootstrap_counts = _compute_bootstrap_counts(hashes, lots.factor)
    in_bag = np.flatnonzero(bootstrap_counts > 0)
    row_offsets, node_ids = in_bag * bins.shape[1], np.ones(len(in_bag), np.intp)

    def lookup_bins(feature_by_node: np.ndarray) -> np.ndarray:
        flat_indices = feature_by_node.take(node_ids)
        flat_indices += row_offsets
        return bins.take(flat_indices)

    for _ in range(first_node.bit_length() - 1):
        goes_right = lookup_bins(features) > split_bins.take(node_ids)
        node_ids += node_ids
        node_ids += goes_right
    offsets = (2 * (node_ids - first_node) + labels.take(in_bag)) * width
    weights = bootstrap_counts.take(in_bag) * 1.0
    histograms = [
        np.bincount(offsets + lookup_bins(candidates), weights, 2 * first_node * width)
        for candidates in lots.tried.T.astype(np.intp, order="C")
    ]
    return np.reshape(histograms, (-1, first_node, 2, width))


def _find_best_splits(
    tallies: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best split (first on ties): candidate index, bin, gain and child counts."""
    left_counts = tallies.transpose(1, 0, 3, 2).cumsum(axis=2, dtype=np.int64)
    counts = np.stack([left_counts, left_counts[:, :, -1:] - left_counts])
    positive_weight = counts[..., 1] * weights[1]
    total_weight = counts[..., 0] * weights[0] + positive_weight
    with np.errstate(invalid="ignore"):
        rates = positive_weight / total_weight
        gains = (
            2
            * total_weight[0]
            * total_weight[1]
            * ((rates[0] - rates[1]) / (total_weight[0] + total_weight[1])) ** 2
        )
    gains = np.nan_to_num(gains).reshape(len(left_counts), -1)
    candidate_indices, split_bins = np.divmod(
        gains.argmax(axis=1), left_counts.shape[2]
    )
    child_counts = counts[:, np.arange(len(left_counts)), candidate_indices, split_bins]
    return candidate_indices, split_bins, gains.max(axis=1), child_counts.swapaxes(0, 1)


def _record_level_splits(
    tree: _Tree,
    lots: _SamplingPlan,
    first_node: int,
    candidate_indices: np.ndarray,
    split_bins: np.ndarray,
    gains: np.ndarray,
    child_counts: np.ndarray,
) -> None:
    """Record the splits for the level starting at ``first_node``, zeroing gains below a leaf."""
    node_ids = np.arange(first_node, 2 * first_node)
    tree.features[node_ids], tree.last_left[node_ids] = (
        lots.tried[node_ids, candidate_indices],
        split_bins,
    )
    tree.gains[node_ids] = gains * ((node_ids == 1) | (tree.gains[node_ids // 2] > 0))
    tree.sizes[node_ids], tree.sizes[2 * first_node : 4 * first_node] = (
        child_counts.sum(axis=1),
        child_counts.reshape(-1, 2),
    )


def _serialize_nodes(
    tree: _Tree, weights: Sequence[float], borders: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield node rows, parents first, pruning sibling leaves that predict the same class."""
    weighted_counts = tree.sizes * weights
    is_split = tree.gains > 0
    predictions = weighted_counts.argmax(axis=1)
    for node in np.flatnonzero(is_split)[::-1]:
        left_id, right_id = 2 * node, 2 * node + 1
        is_split[node] = (
            is_split[left_id]
            or is_split[right_id]
            or predictions[left_id] != predictions[right_id]
        )
    node_order = [
        1,
        *(2 * node + side for node in np.flatnonzero(is_split) for side in (0, 1)),
    ]
    mllib_ids = {node: mllib_id for mllib_id, node in enumerate(node_order)}
    for node, mllib_id in mllib_ids.items():
        split = (-1.0, -1, -1, -1, 0.0)
        if is_split[node]:
            feature = int(tree.features[node])
            left_id = mllib_ids[2 * node]
            threshold = borders[feature][tree.last_left[node]]
            split = (tree.gains[node], left_id, left_id + 1, feature, threshold)
        yield mllib_id, *weighted_counts[node], int(tree.sizes[node].sum()), *split
