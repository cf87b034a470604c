"""Model evaluation on held-out data.

Scaling and class weights are part of each fit, so held-out rows never leak into them. MLlib's
``CrossValidator`` would fit those once for all folds and bin the ROC curve.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently
from bounceback.functions.clinical import READMISSION_WINDOW_DAYS
from bounceback.functions.times import shift_days, timestamp_ntz_literal
from bounceback.models.base import Fitter
from bounceback.operators.cohort import LABEL
from bounceback.operators.curves import roc_auc, compute_threshold_counts
from bounceback.operators.splitting import (
    FOLDS,
    SEED,
    TEST,
    TRAIN,
    assign_stratified_folds,
)
from bounceback.workspace import materialize, materialize_lookup, create_literal_table


class Trial(NamedTuple):
    """Filter conditions that define one train/test split."""

    train: Column
    test: Column


def run_trials(
    df: DataFrame, fitters: Mapping[str, Fitter], trials: Mapping[int, Trial]
) -> DataFrame:
    """Return the split sizes and exact held-out ROC AUC per ``model_name`` and ``trial``.

    Unless the train and test sets each contain both labels, no model is fitted and the AUC is null.
    """
    spark = df.sparkSession
    sizes = dict(zip(trials, df.agg(*map(_count_split_sizes, trials.values())).first()))
    runs = [(name, trial_id) for name in fitters for trial_id in trials]
    run_sizes = create_literal_table(
        spark,
        [(name, trial_id, *sizes[trial_id]) for name, trial_id in runs],
        "model_name string, trial int, "
        "train_rows long, train_positives long, test_rows long, test_positives long",
    )

    def fit_and_score(run: tuple[str, int]) -> DataFrame:
        name, trial_id = run
        model = fitters[name](df.where(trials[trial_id].train))
        scores = materialize(
            model.score(df.where(trials[trial_id].test)).select(LABEL, "score")
        )
        return scores.withColumns({"model_name": F.lit(name), "trial": F.lit(trial_id)})

    valid_runs = [
        (name, trial_id) for name, trial_id in runs if _has_both_labels(sizes[trial_id])
    ]
    if not valid_runs:
        return run_sizes.withColumn("roc_auc", F.lit(None).cast("double"))
    cases = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, fit_and_score, valid_runs).values(),
    )
    by = ["model_name", "trial"]
    aucs = (
        compute_threshold_counts(cases, by).groupBy(*by).agg(roc_auc().alias("roc_auc"))
    )
    return run_sizes.join(aucs, by, "left")


def cross_validate(
    df: DataFrame, fitters: Mapping[str, Fitter], folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Evaluate all models on the same stratified folds, with one row per model and ``fold``."""
    trials = {
        fold: Trial(F.col("fold") != fold, F.col("fold") == fold)
        for fold in range(folds)
    }
    # Fold assignment takes many hashes per row, so materialize it rather than repeat it per fit.
    with_folds = materialize(assign_stratified_folds(df, folds=folds, seed=seed))
    return run_trials(with_folds, fitters, trials).withColumnRenamed("trial", "fold")


def grid_search(
    df: DataFrame,
    candidates: Mapping[str, Fitter],
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the candidates on the training rows, then test only the best one.

    ``df`` must have a ``split`` column. Ties go to the candidate listed first.
    """
    holdout = Trial(F.col("split") == TRAIN, F.col("split") == TEST)
    cv_results = materialize_lookup(
        cross_validate(df.where(holdout.train), candidates, folds, seed)
        .groupBy("model_name")
        .agg(
            F.sum("test_rows").alias("train_rows"),
            # Round so that means differing only by floating-point summation order compare equal.
            F.round(F.avg("roc_auc"), 14).alias("mean_roc_auc"),
            F.stddev_pop("roc_auc").alias("sd_roc_auc"),
        )
    )
    position = F.array_position(F.lit(list(candidates)), F.col("model_name"))
    best_name = cv_results.orderBy(F.desc("mean_roc_auc"), position).first().model_name
    test_results = run_trials(df, {best_name: candidates[best_name]}, {0: holdout})
    return cv_results.withColumn("is_best", F.col("model_name") == best_name).join(
        test_results.select("model_name", F.col("roc_auc").alias("test_roc_auc")),
        "model_name",
        "left",
    )


def backtest(
    df: DataFrame,
    fitters: Mapping[str, Fitter],
    years: Sequence[int],
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Evaluate each ``test_year``, training on admissions whose outcome was known when it began."""

    def build_trial(year: int) -> Trial:
        cutoff = shift_days(timestamp_ntz_literal(datetime(year, 1, 1)), -(window + 1))
        outcome_known = (F.col("start_time") <= cutoff) & (F.col("stop_time") <= cutoff)
        return Trial(train=outcome_known, test=F.year("start_time") == year)

    trials = {year: build_trial(year) for year in years}
    return run_trials(df, fitters, trials).withColumnRenamed("trial", "test_year")


def _count_split_sizes(trial: Trial) -> Column:
    is_positive = F.col(LABEL) == 1
    return F.struct(
        F.count_if(trial.train).alias("train_rows"),
        F.count_if(trial.train & is_positive).alias("train_positives"),
        F.count_if(trial.test).alias("test_rows"),
        F.count_if(trial.test & is_positive).alias("test_positives"),
    )


def _has_both_labels(sizes: Row) -> bool:
    return (
        0 < sizes.train_positives < sizes.train_rows
        and 0 < sizes.test_positives < sizes.test_rows
    )
