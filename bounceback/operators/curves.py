"""Exact ROC and precision-recall curves and their AUCs. Scores are never binned.

``compute_threshold_counts`` runs the expensive step once; the other operators reuse its result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import DECISION_THRESHOLD
from bounceback.functions.integers import ceil_div, floor_div
from bounceback.operators import scans
from bounceback.operators.cases import BY_MODEL
from bounceback.operators.cohort import LABEL
from bounceback.operators.ordered import OrderedGroups
from bounceback.workspace import materialize


def count_labels_by_score(cases: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count positive (``pos``) and negative (``neg``) cases per group and distinct ``score``."""
    return cases.groupBy(*by, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    )


def compute_threshold_counts(
    cases: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute cumulative label counts per group, using each distinct score as a ``threshold``.

    ``place`` ranks the thresholds in descending order. ``pos`` and ``neg`` count the cases at
    exactly that score, ``tp`` and ``fp`` those at or above it, and ``positives`` and ``negatives``
    those of the whole group. ``below`` holds ``pos`` and ``neg`` of the next lower threshold.
    """
    score_counts = materialize(count_labels_by_score(cases, by)).withColumn(
        "descending", -F.col("score")
    )
    return (
        OrderedGroups.of(score_counts, by, ["descending"])
        .scan(
            place=scans.row_number(),
            tp=scans.running_sum("pos"),
            fp=scans.running_sum("neg"),
            positives=scans.group_sum("pos"),
            negatives=scans.group_sum("neg"),
            below=scans.next_row("pos", "neg"),
        )
        .rows.withColumnRenamed("score", "threshold")
        .drop("descending")
    )


def roc_curve(
    thresholds: DataFrame, by: Sequence[str] = BY_MODEL, drop_intermediate: bool = True
) -> DataFrame:
    """Return ROC points from (0, 0); ``drop_intermediate`` omits those between two equal steps."""
    if drop_intermediate:
        is_intermediate = F.struct("pos", "neg").eqNullSafe(F.col("below"))
        thresholds = thresholds.where((F.col("place") == 1) | ~is_intermediate)
    return _build_curve_with_origin(
        thresholds,
        by,
        {
            "tpr": F.try_divide("tp", "positives"),
            "fpr": F.try_divide("fp", "negatives"),
        },
    )


def pr_curve(thresholds: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return precision and recall at every threshold, starting from recall 0 and precision 1."""
    recall = F.when(F.isnull("threshold"), 0.0).otherwise(
        F.try_divide("tp", "positives")
    )
    return _build_curve_with_origin(
        thresholds,
        by,
        {"precision": _precision(F.col("tp"), F.col("fp")), "recall": recall},
    )


def roc_auc() -> Column:
    """Aggregate threshold counts to ROC AUC, counting ties as half; null if a label is absent."""
    positives_above = F.col("tp") - F.col("pos") / 2
    pair_count = F.max("positives").cast("double") * F.max("negatives")
    return F.try_divide(F.sum(F.col("neg") * positives_above), pair_count)


def pr_auc() -> Column:
    """Aggregate threshold counts to trapezoidal PR AUC, which differs from average precision."""
    tp, fp, pos, neg = map(F.col, ("tp", "fp", "pos", "neg"))
    height = (_precision(tp, fp) + _precision(tp - pos, fp - neg)) / 2
    return F.try_divide(F.sum(pos * height), F.max("positives"))


def compute_curve_metrics(
    thresholds: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's size, AUCs, and ``tpr``, ``fpr`` and ``accuracy`` at ``threshold``."""
    tp = _sum_at_or_above_threshold("pos", threshold)
    fp = _sum_at_or_above_threshold("neg", threshold)
    positives = F.max("positives")
    negatives = F.max("negatives")
    return thresholds.groupBy(*by).agg(
        (positives + negatives).alias("cases"),
        positives.alias("positives"),
        roc_auc().alias("roc_auc"),
        pr_auc().alias("pr_auc"),
        F.try_divide(tp, positives).alias("tpr"),
        F.try_divide(fp, negatives).alias("fpr"),
        ((tp + negatives - fp) / (positives + negatives)).alias("accuracy"),
    )


def compare_models(thresholds: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the ROC AUC and PR AUC of each group."""
    return compute_curve_metrics(thresholds, by).select(
        *by, "cases", "positives", "roc_auc", "pr_auc"
    )


def find_best_f1_threshold(
    thresholds: DataFrame,
    by: Sequence[str] = BY_MODEL,
    fixed_threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the threshold that maximizes F1 (highest on a tie) and the F1 at ``fixed_threshold``."""

    def f1_score(tp: Column, fp: Column, positives: Column) -> Column:
        return F.zeroifnull(F.try_divide(2 * tp, tp + fp + positives))

    candidate = F.struct(
        f1_score(F.col("tp"), F.col("fp"), F.col("positives")).alias("f1"),
        "threshold",
        "tp",
        "fp",
        (F.col("positives") - F.col("tp")).alias("fn"),
    )
    f1_at_fixed = f1_score(
        _sum_at_or_above_threshold("pos", fixed_threshold),
        _sum_at_or_above_threshold("neg", fixed_threshold),
        F.max("positives"),
    )
    return (
        thresholds.groupBy(*by)
        .agg(F.max(candidate).alias("best"), f1_at_fixed.alias("f1_at_half"))
        .select(
            *by,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "f1_at_half",
        )
    )


def interpolate_roc_curve(
    thresholds: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Interpolate the exact ROC curve at each integer false positive rate from 0% to 100%.

    Each curve segment is exploded into the grid points it spans, which avoids a join.
    """
    tp, fp, pos, neg, negatives = map(F.col, ("tp", "fp", "pos", "neg", "negatives"))
    first_percent = ceil_div(100 * (fp - neg), negatives)
    last_percent = F.when(fp == negatives, 100).otherwise(
        floor_div(100 * fp - 1, negatives)
    )
    percent = F.col("fpr_percent")
    fraction = (percent * negatives - 100 * (fp - neg)) / (100 * neg)
    tpr = F.when(percent == 100, 1.0).otherwise(
        (tp - pos + pos * fraction) / F.col("positives")
    )
    is_valid_segment = (neg > 0) & (F.col("positives") > 0)
    grid_points = F.when(
        is_valid_segment,
        F.when(first_percent <= last_percent, F.sequence(first_percent, last_percent)),
    )
    return thresholds.withColumn("fpr_percent", F.explode(grid_points)).select(
        *by,
        percent.cast("int").alias("fpr_percent"),
        (F.col("positives") + negatives).alias("cases"),
        tpr.alias("tpr"),
    )


def _precision(tp: Column, fp: Column) -> Column:
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))


def _sum_at_or_above_threshold(count_col: str, threshold: float) -> Column:
    return F.sum(F.when(F.col("threshold") >= threshold, F.col(count_col)).otherwise(0))


def _build_curve_with_origin(
    thresholds: DataFrame, by: Sequence[str], rates: Mapping[str, Column]
) -> DataFrame:
    """Build curve points with ``rates``, adding an origin (null threshold, no predicted positives)."""
    point = F.struct("threshold", "tp", "fp")
    origin = F.struct(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).alias("tp"),
        F.lit(0).alias("fp"),
    )
    points = F.when(F.col("place") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        thresholds.select(*by, "positives", "negatives", F.inline(points))
        .withColumns(rates)
        .drop("positives", "negatives")
    )
