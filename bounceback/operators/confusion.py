"""Confusion matrices and classification metrics at one decision threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import DECISION_THRESHOLD, threshold_predict
from bounceback.functions.rows import stack_rows
from bounceback.operators.cases import BY_MODEL
from bounceback.operators.cohort import LABEL

# Display names for labels 0 and 1 in the classification report.
CLASS_NAMES = ("No Readmission", "Readmission")

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_count_aggs(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return expressions that aggregate cases to ``tp``, ``fp``, ``fn`` and ``tn``."""
    prediction = threshold_predict(F.col("score"), threshold)
    return [
        F.count_if((F.col(LABEL) == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def compute_confusion_from_cases(
    cases: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row per group with the four confusion counts."""
    return cases.groupBy(*by).agg(*confusion_count_aggs(threshold))


def compute_confusion_from_thresholds(
    thresholds: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Derive each group's confusion counts from existing ``compute_threshold_counts`` output."""
    prediction = threshold_predict(F.col("threshold"), threshold)
    label_counts = (F.col("neg"), F.col("pos"))
    return thresholds.groupBy(*by).agg(
        *(
            F.sum(
                F.when(prediction == predicted, label_counts[actual]).otherwise(0)
            ).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(
    confusion_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Unpivot the confusion counts to four rows per group, including zero counts."""
    return confusion_counts.select(
        *by,
        stack_rows(
            {"actual": actual, "predicted": predicted, "cases": F.col(cell)}
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ),
    )


def classification_report(
    confusion_counts: DataFrame,
    by: Sequence[str] = BY_MODEL,
    class_names: tuple[str, str] = CLASS_NAMES,
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages.

    A metric with a zero denominator is reported as 0.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    negative = _class_metrics(right=tn, wrongly_claimed=fn, missed=fp)
    positive = _class_metrics(right=tp, wrongly_claimed=fp, missed=fn)
    total = tp + fp + fn + tn

    def average_metrics(
        negative_weight: Column, positive_weight: Column
    ) -> dict[str, Column]:
        means = {
            name: _divide_or_zero(
                negative[name] * negative_weight + positive[name] * positive_weight,
                negative_weight + positive_weight,
            )
            for name in ("precision", "recall", "f1")
        }
        return {**means, "support": total}

    accuracy = _divide_or_zero(tp + tn, total)
    report = {
        class_names[0]: negative,
        class_names[1]: positive,
        "accuracy": {
            "precision": None,
            "recall": None,
            "f1": accuracy,
            "support": total,
        },
        "macro avg": average_metrics(F.lit(1), F.lit(1)),
        "weighted avg": average_metrics(negative["support"], positive["support"]),
    }
    return confusion_counts.select(
        *by,
        stack_rows({"report_row": name, **metrics} for name, metrics in report.items()),
    )


def _class_metrics(
    right: Column, wrongly_claimed: Column, missed: Column
) -> dict[str, Column]:
    return {
        "precision": _divide_or_zero(right, right + wrongly_claimed),
        "recall": _divide_or_zero(right, right + missed),
        "f1": _divide_or_zero(2 * right, 2 * right + wrongly_claimed + missed),
        "support": right + missed,
    }


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
