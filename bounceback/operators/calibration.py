"""Calibration metrics and logistic recalibration of scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.operators.cases import BY_MODEL
from bounceback.operators.cohort import LABEL
from bounceback.operators.curves import count_labels_by_score
from bounceback.workspace import materialize, materialize_lookup

# Scores are clipped to these bounds so that 0 and 1 have finite log odds.
SCORE_BOUNDS = (0.001, 0.999)

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-8
_LOSS_TOLERANCE = 1e-12


def compute_calibration_bins(
    cases: DataFrame, by: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed rate and Brier score in equal-width score bins."""
    score = F.col("score")
    bin_index = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    return cases.groupBy(*by, bin_index.alias("band")).agg(
        F.count("*").alias("cases"),
        F.sum(LABEL).alias("positives"),
        F.avg(score).alias("mean_score"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg((score - F.col(LABEL)) ** 2).alias("brier"),
    )


def fit_recalibration(cases: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Fit a per-group ``intercept`` and ``slope`` on the log odds that minimize the log loss.

    Each Newton iteration updates all groups in one pass over the distinct scores. If the scores
    separate the labels, no minimum exists and the coefficients are null.
    """
    score_counts = materialize(
        count_labels_by_score(cases, by).select(
            *by, _log_odds().alias("x"), "pos", "neg"
        )
    )

    x = F.col("x")
    weight = F.col("pos") + F.col("neg")
    x_positive = F.when(F.col("pos") > 0, x)
    x_negative = F.when(F.col("neg") > 0, x)
    classes_overlap = (F.max(x_positive) > F.min(x_negative)) & (
        F.max(x_negative) > F.min(x_positive)
    )
    group_stats = materialize_lookup(
        score_counts.groupBy(*by).agg(
            F.sum(weight).alias("cases"),
            _mean_log_loss(x).alias("log_loss_before"),
            (F.sum(weight * x) / F.sum(weight)).alias("centre"),
            F.when(classes_overlap, F.log(F.sum("pos") / F.sum("neg"))).alias(
                "base_log_odds"
            ),
        )
    )

    relative_steps = [
        F.abs(f"step.{coef}") / (1 + F.abs(f"best.{coef}"))
        for coef in ("level", "slope")
    ]
    state = _init_newton_state(group_stats.where(F.isnotnull("base_log_odds")), by)
    for _ in range(_MAX_ITERATIONS):
        state = materialize_lookup(_run_newton_iteration(score_counts, state, by))
        if state.where(F.greatest(*relative_steps) > _STEP_TOLERANCE).isEmpty():
            break
    else:
        raise RuntimeError(
            f"recalibration did not converge in {_MAX_ITERATIONS} passes"
        )

    # The identity mapping is a candidate fit, so only floating-point error can increase the loss.
    loss = F.when(F.isnotnull("best"), F.least("best.loss", "log_loss_before"))
    corrections = group_stats.join(state.drop("centre"), list(by), "left").select(
        *by,
        "cases",
        (F.col("best.level") - F.col("best.slope") * F.col("centre")).alias(
            "intercept"
        ),
        "best.slope",
        "log_loss_before",
        loss.alias("log_loss_after"),
    )
    return materialize_lookup(corrections)


def apply_recalibration(
    scores: DataFrame, corrections: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add ``calibrated_score``, falling back to the raw score for groups without a correction."""
    margin = F.col("intercept") + F.col("slope") * _log_odds()
    calibrated = F.coalesce(1 / (1 + F.exp(-margin)), "score")
    coefficients = corrections.select(*by, "intercept", "slope")
    return scores.join(coefficients, list(by), "left").select(
        *scores.columns, calibrated.alias("calibrated_score")
    )


def _log_odds() -> Column:
    low, high = SCORE_BOUNDS
    probability = F.greatest(F.least("score", F.lit(high)), F.lit(low))
    return F.log(probability / (1 - probability))


def _init_newton_state(group_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Initialize each fit at the base rate with zero slope, centred on the mean log odds."""
    return group_stats.select(
        *by,
        "centre",
        _coefficients_struct(
            F.col("base_log_odds"), F.lit(0.0), F.lit(float("inf")).alias("loss")
        ).alias("best"),
        _coefficients_struct(F.lit(0.0), F.lit(0.0)).alias("step"),
    )


def _run_newton_iteration(
    score_counts: DataFrame, state: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Accept each group's step and compute the next if the loss decreased; otherwise halve it."""
    centred_intercept = F.col("best.level") + F.col("step.level")
    slope = F.col("best.slope") + F.col("step.slope")
    z = F.col("z")
    margin = F.col("margin")
    probability = F.col("chance")
    residual = F.col("pos") * (1 - probability) - F.col("neg") * probability
    curvature = (F.col("pos") + F.col("neg")) * probability * (1 - probability)
    loss_and_derivatives = (
        score_counts.join(state, list(by))
        .withColumn("z", F.col("x") - F.col("centre"))
        .withColumn("margin", centred_intercept + slope * z)
        .withColumn("chance", 1 / (1 + F.exp(-margin)))
        .groupBy(*by)
        .agg(
            _mean_log_loss(margin).alias("loss"),
            *(F.sum(residual * z**power).alias(f"g{power}") for power in range(2)),
            *(F.sum(curvature * z**power).alias(f"h{power}") for power in range(3)),
        )
    )

    g0, g1, h0, h1, h2 = map(F.col, ("g0", "g1", "h0", "h1", "h2"))
    determinant = h0 * h2 - h1 * h1
    newton_step = _coefficients_struct(
        (h2 * g0 - h1 * g1) / determinant, (h0 * g1 - h1 * g0) / determinant
    )
    halved_step = _coefficients_struct(F.col("step.level") / 2, F.col("step.slope") / 2)
    is_accepted = (F.col("loss") <= F.col("best.loss") + _LOSS_TOLERANCE) & (
        determinant > 0
    )
    return loss_and_derivatives.join(state, list(by)).select(
        *by,
        "centre",
        F.when(
            is_accepted, _coefficients_struct(centred_intercept, slope, F.col("loss"))
        )
        .otherwise(F.col("best"))
        .alias("best"),
        F.when(is_accepted, newton_step).otherwise(halved_step).alias("step"),
    )


def _coefficients_struct(
    centred_intercept: Column, slope: Column, *extra_fields: Column
) -> Column:
    return F.struct(
        centred_intercept.alias("level"), slope.alias("slope"), *extra_fields
    )


def _mean_log_loss(margin: Column) -> Column:
    """Aggregate label counts to the mean log loss, without overflow at large margins."""
    pos, neg = F.col("pos"), F.col("neg")
    linear_term = F.when(margin > 0, neg).otherwise(pos) * F.abs(margin)
    return F.sum(linear_term + (pos + neg) * F.log1p(F.exp(-F.abs(margin)))) / F.sum(
        pos + neg
    )
