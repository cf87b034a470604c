"""Paired ROC AUC comparison of models scored on the same cases (DeLong et al., 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.operators.cohort import LABEL
from bounceback.operators.curves import compute_threshold_counts
from bounceback.operators.ordered import OrderedGroups
from bounceback.workspace import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

_MODEL_PAIR_COLS = ("model_a", "model_b")


def compute_paired_auc_differences(cases: DataFrame) -> DataFrame:
    """Compute each model pair's AUCs and a 95% confidence interval for their difference.

    Only encounters scored by both models are used. The AUCs are null unless both classes are
    present, and the interval is null unless each class has at least two cases.
    """
    is_positive = F.col(LABEL) == 1
    placement_diff = F.col("a") - F.col("b")

    def compute_variance_of_mean(condition: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(condition, placement_diff)), F.count_if(condition)
        )

    auc_diff = F.col("auc_a") - F.col("auc_b")
    margin = Z_95 * F.col("std_error")
    return (
        _compute_placement_values(_pair_latest_scores(cases))
        .groupBy(*_MODEL_PAIR_COLS)
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_positive).alias("positives"),
            *(
                F.avg(F.when(is_positive, F.col(side))).alias(f"auc_{side}")
                for side in "ab"
            ),
            F.sqrt(
                sum(map(compute_variance_of_mean, (is_positive, ~is_positive)))
            ).alias("std_error"),
        )
        .withColumns(
            {"lower_bound": auc_diff - margin, "upper_bound": auc_diff + margin}
        )
    )


def _pair_latest_scores(cases: DataFrame) -> DataFrame:
    """Return the latest scores ``a`` and ``b`` per model pair and encounter scored by both."""
    latest_scores = cases.groupBy("encounter", LABEL, "model_name").agg(
        F.max(F.struct("scored_at", "score"))["score"]
    )
    scores_a, scores_b = (
        latest_scores.toDF("encounter", LABEL, f"model_{side}", side) for side in "ab"
    )
    return materialize(
        scores_a.join(scores_b, ["encounter", LABEL]).where("model_a < model_b")
    )


def _compute_placement_values(paired_scores: DataFrame) -> DataFrame:
    """Replace each score with the fraction of opposite-class cases it ranks correctly against."""
    group_cols = [*_MODEL_PAIR_COLS, "side"]
    scores = paired_scores.unpivot(
        [*_MODEL_PAIR_COLS, "encounter", LABEL], ["a", "b"], "side", "score"
    )
    placement_lookup = compute_threshold_counts(scores, group_cols).select(
        *group_cols,
        F.col("threshold").alias("score"),
        F.try_divide(F.expr("negatives - fp + neg / 2"), "negatives").alias(
            "negatives_below"
        ),
        F.try_divide(F.expr("tp - pos / 2"), "positives").alias("positives_above"),
    )
    placement = F.expr(f"if({LABEL} = 1, negatives_below, positives_above)")
    # A model with few distinct scores gives many cases the same score, creating a hot join key.
    return (
        OrderedGroups.of(scores, [*group_cols, "score"], ["encounter"])
        .attach(placement_lookup)
        .rows.groupBy(*_MODEL_PAIR_COLS, "encounter", LABEL)
        .agg(
            *(
                F.max(F.when(F.col("side") == side, placement)).alias(side)
                for side in "ab"
            )
        )
    )
