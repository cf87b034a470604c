"""Confidence intervals for ROC AUC using the Poisson bootstrap.

Each case enters a resample a Poisson(1) number of times, which needs no coordination between
tasks (Hanley and MacGibbon, 2006). The scores are sorted once. All resamples are then drawn per
block of consecutive thresholds, each reduced to its positive, negative and concordant pair counts.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.functions.integers import floor_div
from bounceback.operators.cases import BY_MODEL
from bounceback.operators.splitting import SEED

RESAMPLES = 1000

_MIN_BLOCK_THRESHOLDS = 4096
_MAX_DRAWS_PER_BATCH = 2_000_000
_ORIGINAL_SAMPLE_ID = 0
_BLOCK_SUMS_SCHEMA = "block long, resample int, pos double, neg double, wins double"


def bootstrap_roc_auc_interval(
    thresholds: DataFrame,
    by: Sequence[str] = BY_MODEL,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact ROC AUC and its percentile interval for each group that has both labels.

    Block size grows with the square root of the group size, keeping both the size and the number
    of blocks small. Blocks depend only on the data, which makes the interval reproducible.
    """
    case_count = F.col("positives") + F.col("negatives")
    block_size = F.greatest(F.ceil(F.sqrt(case_count)), F.lit(_MIN_BLOCK_THRESHOLDS))
    schema = StructType(
        [*thresholds.select(*by).schema, *StructType.fromDDL(_BLOCK_SUMS_SCHEMA)]
    )
    block_sums = (
        thresholds.where((F.col("positives") > 0) & (F.col("negatives") > 0))
        .select(
            *by,
            "place",
            "pos",
            "neg",
            floor_div(F.col("place"), block_size).alias("block"),
        )
        .withColumn("entropy", F.xxhash64(F.lit(seed), *by, "block"))
        .groupBy(*by, "block")
        .applyInPandas(_make_block_resampler(by, resamples), schema)
    )

    cumulative_window = Window.partitionBy(*by, "resample").orderBy("block")
    aucs = (
        block_sums.withColumn(
            "higher", F.sum("pos").over(cumulative_window) - F.col("pos")
        )
        .groupBy(*by, "resample")
        .agg(
            (F.sum("pos") + F.sum("neg")).cast("long").alias("cases"),
            F.try_divide(
                F.sum(F.col("wins") + F.col("higher") * F.col("neg")),
                F.sum("pos") * F.sum("neg"),
            ).alias("area"),
        )
    )
    is_original = F.col("resample") == _ORIGINAL_SAMPLE_ID
    resampled_auc = F.when(~is_original, F.col("area"))
    tail_prob = (1 - confidence) / 2
    return aucs.groupBy(*by).agg(
        F.max(F.when(is_original, F.col("cases"))).alias("cases"),
        F.max(F.when(is_original, F.col("area"))).alias("roc_auc"),
        F.percentile(resampled_auc, tail_prob).alias("lower_bound"),
        F.percentile(resampled_auc, 1 - tail_prob).alias("upper_bound"),
    )


def _make_block_resampler(
    by: Sequence[str], resamples: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that computes a block's label totals and concordant pair counts.

    Its output has one row for the original sample, followed by one per resample.
    The function is self-contained, so executors need not have this package installed.
    """

    def compute_block_sums(counts: np.ndarray) -> np.ndarray:
        pos, neg = counts[:, 0], counts[:, 1]
        concordant_pairs = (neg * (pos.cumsum(axis=1) - pos / 2)).sum(axis=1)
        return np.column_stack([pos.sum(axis=1), neg.sum(axis=1), concordant_pairs])

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        counts = block.sort_values("place")[["pos", "neg"]].to_numpy().T
        # Adjacent thresholds whose cases all share one label can be merged before sampling.
        label_sign = np.sign(counts[0]) - np.sign(counts[1])
        run_starts = np.flatnonzero(
            np.r_[True, (label_sign[1:] != label_sign[:-1]) | (label_sign[1:] == 0)]
        )
        counts = np.add.reduceat(counts, run_starts, axis=1)

        rng = np.random.default_rng(int(block["entropy"].iat[0]) % 2**64)
        batch_size = max(1, _MAX_DRAWS_PER_BATCH // counts.size)
        sums = [compute_block_sums(counts[np.newaxis])]
        for offset in range(0, resamples, batch_size):
            shape = (min(batch_size, resamples - offset), *counts.shape)
            sums.append(compute_block_sums(rng.poisson(counts, shape)))
        sums_pdf = pd.DataFrame(np.concatenate(sums), columns=["pos", "neg", "wins"])
        keys = {name: block[name].iat[0] for name in (*by, "block")}
        return sums_pdf.rename_axis("resample").reset_index().assign(**keys)

    return resample_block
