"""Operators that join logged risk scores to admissions.

A *case* is one score paired with its observed outcome. All evaluation operators take cases:
rows with ``score``, the label and the grouping columns, regardless of which model produced them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.times import month_start
from bounceback.operators.cohort import filter_cohort
from bounceback.operators.ranking import top_k_per_group
from bounceback.operators.skew import skew_aware_join

BY_MODEL = ("model_name",)


def filter_valid_scores(risk_scores: DataFrame) -> DataFrame:
    """Keep rows with a model name and a score in [0, 1], which excludes failed runs."""
    return risk_scores.where(F.isnotnull("model_name") & F.col("score").between(0, 1))


def join_scores_to_admissions(
    risk_scores: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Join each valid score to its admission; rescored encounters are not deduplicated."""
    by_encounter = admissions.withColumnRenamed("id", "encounter")
    return skew_aware_join(filter_valid_scores(risk_scores), by_encounter, "encounter")


def select_highest_risk_discharges(
    risk_scores: DataFrame, encounters: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` highest-scoring distinct patients per model, hospital and discharge month."""
    discharges = (
        filter_cohort(encounters)
        .where(F.isnotnull("organization") & F.isnotnull("stop_time"))
        .withColumn("discharge_month", month_start(F.col("stop_time")))
    )
    group_cols = ["model_name", "organization", "discharge_month"]
    order_by = [F.desc("score"), F.asc("encounter")]
    candidates = join_scores_to_admissions(risk_scores, discharges)
    top_per_patient = top_k_per_group(candidates, [*group_cols, "patient"], order_by, 1)
    return top_k_per_group(top_per_patient, group_cols, order_by, k).select(
        *group_cols, "place", "patient", "encounter", "score"
    )
