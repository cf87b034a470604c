"""Class-weighted, L2-regularized logistic regression on standardized features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.models.base import LabelCounts, RiskModel
from bounceback.models.blocks import cached_blocks, sum_over
from bounceback.operators.cohort import LABEL
from bounceback.operators.features import FEATURES
from bounceback.operators.scaling import Scaler
from bounceback.operators.splitting import balanced_class_weight
from bounceback.workspace import create_literal_table

# Newton's method converges quadratically, so the remaining error is about this step size squared.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """A logistic model with standardized coefficients, scored using a native column expression."""

    scaler: Scaler
    intercept: float
    coefficients: Mapping[str, float]

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each feature's scaling, coefficient and odds ratio, plus an intercept row."""
        feature_rows = [
            (name, self.scaler.means[name], self.scaler.divisors[name], coefficient)
            for name, coefficient in self.coefficients.items()
        ]
        return create_literal_table(
            spark,
            [*feature_rows, ("intercept", None, None, self.intercept)],
            "term string, mean double, divisor double, coefficient double",
        ).withColumn("odds_ratio", F.exp("coefficient"))

    def _with_score(self, df: DataFrame) -> DataFrame:
        scaled_cols = self.scaler.standard_scores()
        margin = self.intercept + sum(
            scaled_cols[name] * coef for name, coef in self.coefficients.items()
        )
        return df.withColumn("score", 1 / (1 + F.exp(-margin)))


def fit_logistic(
    train: DataFrame,
    c: float = 1.0,
    features: Sequence[str] = FEATURES,
    newton_steps: int = 25,
    max_iterations: int = 1000,
) -> LogisticModel:
    """Minimize the class-weighted sum of log losses plus ``|coefficients|**2 / (2 * c)``.

    The history features are nearly collinear, so L-BFGS needs a hundred passes or more
    where Newton's method needs under ten. Newton steps are undamped, so the fit falls back to
    L-BFGS in the rare case that it does not converge within ``newton_steps``.
    """
    if not 0 < c < math.inf:
        raise ValueError(f"c must be positive and finite, not {c}")
    scaler, raw_counts = Scaler.fit_beside(train, features, *LabelCounts.aggregates())
    counts = LabelCounts.checked(*(raw_counts or (0, 0)))
    solution = _fit_by_newton(train, scaler, counts, c, newton_steps)
    if solution is None:
        scaled_cols = list(scaler.standard_scores().values())
        solution = fit_by_lbfgs(
            _build_examples(train, scaled_cols, counts), counts, c, max_iterations
        )
    intercept, *coefficients = solution
    return LogisticModel(scaler, intercept, dict(zip(features, coefficients)))


def fit_by_lbfgs(
    examples: DataFrame, counts: LabelCounts, c: float, max_iterations: int = 5000
) -> list[float]:
    """Return the intercept and coefficients fitted by L-BFGS, or raise if it does not converge.

    ``examples`` must have ``features``, ``label`` and ``weight`` columns. MLlib divides the loss
    by the total weight, which equals the row count, so the penalty is scaled to match.
    """
    model = LogisticRegression(
        regParam=1 / (c * counts.rows),
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-9,
    ).fit(examples)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the logistic fit did not converge in {max_iterations} iterations"
        )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _fit_by_newton(
    train: DataFrame, scaler: Scaler, counts: LabelCounts, c: float, steps: int
) -> list[float] | None:
    """Return the intercept and coefficients, or ``None`` if not converged. Reads ``train`` once."""
    compute_derivatives = partial(
        _compute_gradient_and_hessian,
        means=np.array(list(scaler.means.values())),
        divisors=np.array(list(scaler.divisors.values())),
        weights=balanced_class_weight(
            counts.rows, np.array([counts.rows - counts.positives, counts.positives])
        ),
    )
    penalty = np.diag([0.0] + [1 / c] * len(scaler.means))
    solution = np.zeros(len(penalty))
    columns = [F.col(name).cast("double") for name in (*scaler.means, LABEL)]
    with cached_blocks(train.select(*columns), _downcast_columns) as blocks:
        for _ in range(steps):
            derivatives = sum_over(
                blocks, partial(compute_derivatives, solution=solution)
            )
            try:
                step = np.linalg.solve(
                    derivatives[1:] + penalty, derivatives[0] + penalty @ solution
                )
            except np.linalg.LinAlgError:
                return None
            solution = solution - step
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return solution.tolist()
    return None


def _downcast_columns(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Downcast each column to int16 where the conversion is lossless."""
    with np.errstate(invalid="ignore"):
        int16_columns = [column.astype(np.int16) for column in columns]
    return [
        downcast if (downcast == original).all() else original
        for downcast, original in zip(int16_columns, columns)
    ]


def _compute_gradient_and_hessian(
    block: list[np.ndarray],
    means: np.ndarray,
    divisors: np.ndarray,
    weights: np.ndarray,
    solution: np.ndarray,
) -> np.ndarray:
    """Return the gradient (row 0) and Hessian (remaining rows) of a block's weighted log loss."""
    *features, labels = block
    inputs = np.array([np.ones(len(labels)), *features])
    inputs[1:] -= means[:, np.newaxis]
    inputs[1:] /= divisors[:, np.newaxis]
    with np.errstate(over="ignore"):
        probabilities = 1 / (1 + np.exp(-solution @ inputs))
    sample_weights = np.where(labels == 1, weights[1], weights[0])
    gradient = inputs @ (sample_weights * (probabilities - labels))
    inputs *= np.sqrt(sample_weights * probabilities * (1 - probabilities))
    return np.vstack([gradient, inputs @ inputs.T])


def _build_examples(
    train: DataFrame, feature_cols: list[Column], counts: LabelCounts
) -> DataFrame:
    return train.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(LABEL).alias("label"),
        counts.weight().alias("weight"),
    )
