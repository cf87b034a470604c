"""Histogram-based gradient boosting for large tables, trained on blocks of binned features.

Training scans the data once per level of every tree. MLlib stores several objects per row and
visits them all on each pass. This implementation stores one byte per feature and builds histograms
only for the smaller child of each split, deriving its sibling by histogram subtraction. Binning,
loss and split selection match ``GBTClassifier``, so the trees are identical up to tie-breaking.
Residuals are quantized so that their sums are exact and independent of partitioning.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from bounceback.models.binning import MAX_BINS, bin_features, repartition_evenly
from bounceback.models.blocks import cached_blocks, sum_over
from bounceback.models.ensembles import save_ensemble
from bounceback.workspace import create_literal_table

# Node IDs must fit in one byte: the root is 1, and node n has children 2n and 2n + 1.
MAX_DEPTH = 7

# With fewer rows, Python task startup takes longer than the pass itself.
_MIN_ROWS_PER_TASK = 750_000

# Re-caching blocks with updated margins costs more than re-evaluating a few trees.
_TREES_PER_CACHE = 5
_TREES_PER_LINEAGE = 10 * _TREES_PER_CACHE

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, rawCount long, gain double, "
    "leftChild int, rightChild int, featureIndex int, border double"
)
_NODE_DATA_EXPR = """struct(
    id, prediction, double('NaN') AS impurity,
    array(double(rawCount), rawCount * prediction, double('NaN')) AS impurityStats,
    rawCount, gain, leftChild, rightChild,
    struct(featureIndex, if(leftChild < 0, array(), array(border)) AS leftCategoriesOrThreshold,
           -1 AS numCategories) AS split
) AS nodeData"""

# Bin indices per feature, labels encoded as -1 and 1, and margins from the trees applied so far.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Node ID -> (feature index, highest bin routed left), with parents before children.
_Splits = dict[int, tuple[int, int]]
# One entry per tree: its splits and its margin updates indexed by node ID.
_Steps = Sequence[tuple[_Splits, np.ndarray]]


class _Tree(NamedTuple):
    """A regression tree's splits and per-node row counts, mean residuals and variance reductions."""

    splits: _Splits
    sizes: np.ndarray
    means: np.ndarray
    gains: np.ndarray


def fit_gbt_classifier(
    examples: DataFrame,
    num_rows: int,
    borders: Sequence[np.ndarray],
    settings: GBTClassifier,
) -> GBTClassificationModel:
    """Fit boosted trees to ``examples``, whose columns are the features followed by the label.

    ``settings`` supplies the number of trees, maximum depth and learning rate.
    Node impurity (variance) is not stored in the model because no result depends on it.
    """
    spark = examples.sparkSession
    # Residuals are bounded by 4, so any quantized sum fits in a double's 53-bit significand.
    grid = 2.0 ** (num_rows.bit_length() - 51)
    weights = [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)
    trees, steps = [], []
    partitioned = repartition_evenly(examples, num_rows, _MIN_ROWS_PER_TASK)
    with cached_blocks(
        partitioned, partial(_pack_block, borders=borders)
    ) as base_blocks:
        previous_blocks = blocks = base_blocks
        num_cached = 0
        try:
            for weight in weights:
                if refresh_cache := len(steps) == num_cached + _TREES_PER_CACHE:
                    reset_lineage = len(steps) % _TREES_PER_LINEAGE == 0
                    source, pending = (
                        (base_blocks, steps[:])
                        if reset_lineage
                        else (blocks, steps[num_cached:])
                    )
                    previous_blocks, blocks = blocks, source.map(
                        partial(_update_margins, steps=pending)
                    )
                    blocks.persist(StorageLevel.MEMORY_AND_DISK)
                    num_cached = len(steps)
                # The first tree is fitted directly to the labels, which equal half the gradient.
                histogram_fn = partial(
                    _compute_histograms,
                    pending=steps[num_cached:],
                    scale=4 if steps else 2,
                    grid=grid,
                )
                trees.append(
                    tree := _grow_tree(blocks, histogram_fn, settings.getMaxDepth())
                )
                steps.append((tree.splits, weight * tree.means))
                if refresh_cache and previous_blocks is not base_blocks:
                    previous_blocks.unpersist()
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()
    return _to_mllib_model(spark, trees, weights, borders, settings)


def _pack_block(columns: list[np.ndarray], borders: Sequence[np.ndarray]) -> _Block:
    *features, labels = columns
    return (
        bin_features(features, borders),
        (2 * labels - 1).astype(np.int8),
        np.zeros(len(labels)),
    )


def _assign_nodes(bins: np.ndarray, splits: _Splits) -> np.ndarray:
    """Return the leaf node ID for each row."""
    node_ids = np.ones(bins.shape[1], np.uint8)
    for node, (feature, split_bin) in splits.items():
        node_ids += (node_ids == node) * ((bins[feature] > split_bin) + np.uint8(node))
    return node_ids


def _update_margins(block: _Block, steps: _Steps) -> _Block:
    bins, labels, margins = block
    for splits, node_values in steps:
        margins = margins + node_values.take(_assign_nodes(bins, splits))
    return bins, labels, margins


def _compute_histograms(
    block: _Block,
    pending: _Steps,
    splits: _Splits,
    wanted: list[int],
    scale: int,
    grid: float,
) -> np.ndarray:
    """Return (row count, residual sum) histograms by feature and bin for each ``wanted`` node.

    ``pending`` holds the trees not yet included in the block's margins.
    """
    bins, labels, margins = block
    num_bins = MAX_BINS
    offsets = np.full(2 ** (MAX_DEPTH + 1), -1)
    offsets[wanted] = num_bins * np.arange(len(wanted))
    offsets = offsets.take(_assign_nodes(bins, splits))
    if splits:
        row_indices = np.flatnonzero(offsets >= 0)
        bins, labels, margins, offsets = (
            array.take(row_indices, axis=-1) for array in (*block, offsets)
        )
    _, _, margins = _update_margins((bins, labels, margins), pending)
    with np.errstate(over="ignore"):
        residuals = (
            np.rint(scale * labels / (1 + np.exp(2 * labels * margins)) / grid) * grid
        )
    histograms = np.empty((len(wanted), 2, len(bins), num_bins))
    for feature, feature_bins in enumerate(bins):
        flat_indices = offsets + feature_bins
        for stat_index, weights in enumerate((None, residuals)):
            sums = np.bincount(flat_indices, weights, len(wanted) * num_bins)
            histograms[:, stat_index, feature] = sums.reshape(-1, num_bins)
    return histograms


def _grow_tree(blocks: RDD, histogram_fn: partial, depth: int) -> _Tree:
    """Fit a regression tree to the residuals, using one pass over the data per level."""
    tree = _Tree({}, *np.zeros((3, 2 ** (depth + 1))))
    target_nodes, parent_histograms = [1], {}
    for _ in range(depth):
        if not target_nodes:
            break
        aggregated = sum_over(
            blocks, partial(histogram_fn, splits=dict(tree.splits), wanted=target_nodes)
        )
        histograms = dict(zip(target_nodes, aggregated))
        histograms |= {
            node ^ 1: parent_histograms[node // 2] - histograms[node]
            for node in target_nodes
            if node > 1
        }
        target_nodes, parent_histograms = [], histograms
        for node in sorted(histograms):
            if _split_node(tree, node, histograms[node]):
                target_nodes.append(min(2 * node, 2 * node + 1, key=tree.sizes.item))
    return tree


def _split_node(tree: _Tree, node: int, histograms: np.ndarray) -> bool:
    """Apply the best split (first on ties) to ``node``; return False if none reduces variance."""
    left_stats = histograms.cumsum(axis=-1)
    size, residual_sum = left_stats[:, 0, -1]
    tree.sizes[node], tree.means[node] = size, residual_sum / size
    sizes = np.array([left_stats[0], size - left_stats[0]])
    means = np.array([left_stats[1], residual_sum - left_stats[1]]) / np.maximum(
        sizes, 1
    )
    gains = sizes.prod(axis=0) * ((means[0] - means[1]) / size) ** 2
    feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature, split_bin] <= 0:
        return False
    children = [2 * node, 2 * node + 1]
    tree.splits[node], tree.gains[node] = (feature, split_bin), gains[
        feature, split_bin
    ]
    tree.sizes[children] = sizes[:, feature, split_bin]
    tree.means[children] = means[:, feature, split_bin]
    return True


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    weights: Sequence[float],
    borders: Sequence[np.ndarray],
    settings: GBTClassifier,
) -> GBTClassificationModel:
    """Convert the trees to a standard MLlib model by saving them in its format and loading them."""
    node_rows = []
    for tree_id, tree in enumerate(trees):
        node_order = [1, *(2 * node + side for node in tree.splits for side in (0, 1))]
        for mllib_id, node in enumerate(node_order):
            split = (-1.0, -1, -1, -1, 0.0)
            if node in tree.splits:
                (feature, split_bin), left_id = tree.splits[node], node_order.index(
                    2 * node
                )
                split = (
                    tree.gains[node],
                    left_id,
                    left_id + 1,
                    feature,
                    borders[feature][split_bin],
                )
            node_rows.append(
                (tree_id, mllib_id, tree.means[node], int(tree.sizes[node]), *split)
            )

    model_path = save_ensemble(
        create_literal_table(spark, node_rows, _NODE_SCHEMA).selectExpr(
            "treeID", _NODE_DATA_EXPR
        ),
        weights,
        model_class="classification.GBTClassificationModel",
        tree_class="regression.DecisionTreeRegressionModel",
        settings=settings,
        params=("maxIter", "stepSize", "seed"),
        sizes={"numFeatures": len(borders)},
    )
    return GBTClassificationModel.load(model_path)
