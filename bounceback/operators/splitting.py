"""Random train/test splits and cross-validation folds of exact sizes.

Each stratum is divided in the order of a seeded hash of the key. Only the hash values at the
split boundaries have to be found, so the assignment is a plain column expression: the table is
neither sorted nor shuffled, and the result does not depend on its row order or partitioning.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.integers import flag
from bounceback.operators.cohort import LABEL
from bounceback.workspace import create_literal_table

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
TRAIN, TEST = "train", "test"

# Hashes are counted in 2**14 buckets, and only buckets that contain a boundary are ranked.
_BUCKET_BITS = 14

# Maps each stratum's row count to the 0-based start rank of every split after the first.
BoundaryFn = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def stratified_split(
    df: DataFrame,
    label_col: str = LABEL,
    key_col: str = "id",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that preserves the label proportions.

    ``key_col`` must be unique. Materialize ``df`` first if it is expensive to recompute.
    """

    def compute_boundaries(counts: Mapping[int, int]) -> dict[int, list[int]]:
        if 1 in counts.values():
            raise ValueError(
                f"a label with a single row cannot be split; label counts: {counts}"
            )
        return {
            label: [test_count]
            for label, test_count in allocate_test_counts(counts, test_share).items()
        }

    return df.withColumn(
        "split",
        _split_name(
            _assign_split_index(df, key_col, F.col(label_col), compute_boundaries, seed)
        ),
    )


def grouped_split(
    df: DataFrame,
    key_col: str = "patient",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, holding out all rows for a share of the ``key_col`` values."""

    def compute_boundaries(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            stratum: [test_count]
            for stratum, test_count in allocate_test_counts(counts, test_share).items()
        }

    split_index = _assign_split_index(
        df.select(key_col).distinct(), key_col, F.lit(0), compute_boundaries, seed
    )
    return df.withColumn("split", _split_name(split_index))


def assign_stratified_folds(
    df: DataFrame,
    label_col: str = LABEL,
    key_col: str = "id",
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column, stratified by label. Remainder rows go to the first folds."""

    def compute_boundaries(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [
                fold * (count // folds) + min(fold, count % folds)
                for fold in range(1, folds)
            ]
            for label, count in counts.items()
        }

    return df.withColumn(
        "fold",
        _assign_split_index(df, key_col, F.col(label_col), compute_boundaries, seed),
    )


def get_train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame that has a ``split`` column."""
    return df.where(F.col("split") == TRAIN), df.where(F.col("split") == TEST)


def allocate_test_counts(
    counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ``ceil(test_share * total)`` test rows to labels by the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    total = sum(counts.values())
    test_size = math.ceil(total * Fraction(str(test_share)))
    test_counts = {label: count * test_size // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(counts[label] * test_size % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def balanced_class_weight(total_count: Column | int, class_count: Column) -> Column:
    """Return the row weight that balances two classes, with weights summing to ``total_count``."""
    return total_count / (2.0 * class_count)


def split_sizes(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Compute the row count and readmission rate of each split."""
    return df.groupBy("split").agg(
        F.count("*").alias("row_count"), F.avg(label_col).alias("readmission_rate")
    )


def summarize_splits(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return each label's row count and share per split, with the training set's class weights."""
    row_count = F.col("row_count")
    split_size = F.col("split_rows")
    return (
        df.groupBy("split", label_col)
        .agg(F.count("*").alias("row_count"))
        .withColumn("split_rows", F.sum(row_count).over(Window.partitionBy("split")))
        .withColumn("share", row_count / split_size)
        .withColumn(
            "class_weight",
            F.when(
                F.col("split") == TRAIN, balanced_class_weight(split_size, row_count)
            ),
        )
    )


def _split_name(split_index: Column) -> Column:
    return F.when(split_index == 0, TEST).otherwise(TRAIN)


def _assign_split_index(
    df: DataFrame, key_col: str, stratum: Column, borders: BoundaryFn, seed: int
) -> Column:
    """Return a row's split index: the number of stratum boundaries at or before its (hash, key)."""
    key_hash = F.xxhash64(F.lit(seed), key_col)
    hashed_keys = df.select(
        stratum.alias("stratum"),
        F.shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        key_hash.alias("draw"),
        F.col(key_col).alias("key"),
    )
    bucket_window = Window.partitionBy("stratum", "border").orderBy("draw", "key")
    boundary_rows = (
        hashed_keys.join(
            F.broadcast(_locate_boundaries(hashed_keys, borders)), ["stratum", "bucket"]
        )
        .withColumn("seq", F.row_number().over(bucket_window))
        .where(F.col("seq") == F.col("offset") + 1)
    )
    split_index = F.lit(0)
    # Safe to collect: one row per stratum and boundary, regardless of table size.
    for boundary in boundary_rows.collect():
        passes_tie_break = (key_hash == boundary.draw) & (
            F.col(key_col) >= boundary.key
        )
        split_index += flag(
            (stratum == boundary.stratum)
            & ((key_hash > boundary.draw) | passes_tie_break)
        )
    return split_index


def _locate_boundaries(hashed_keys: DataFrame, borders: BoundaryFn) -> DataFrame:
    """Return one row per stratum and boundary, with its hash bucket and offset in that bucket."""
    counts = dict(hashed_keys.groupBy("stratum").count().collect())
    ranks = [
        (stratum, boundary_index, rank)
        for stratum, stratum_ranks in borders(counts).items()
        for boundary_index, rank in enumerate(stratum_ranks)
    ]
    ranks_df = create_literal_table(
        hashed_keys.sparkSession, ranks, "stratum int, border int, rank long"
    )
    bucket_size = F.col("count")
    first_rank = (
        F.sum(bucket_size).over(Window.partitionBy("stratum").orderBy("bucket"))
        - bucket_size
    )
    return (
        hashed_keys.groupBy("stratum", "bucket")
        .count()
        .withColumn("first_rank", first_rank)
        .join(ranks_df, "stratum")
        .withColumn("offset", F.col("rank") - F.col("first_rank"))
        .where(F.col("offset").between(0, bucket_size - 1))
        .select("stratum", "bucket", "border", "offset")
    )
