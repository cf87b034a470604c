"""Exact statistics of the numeric features: summaries, correlations and drift."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.integers import floor_div
from bounceback.functions.rows import stack_rows
from bounceback.operators import scans
from bounceback.operators.features import FEATURES
from bounceback.operators.ordered import OrderedGroups
from bounceback.workspace import materialize, create_literal_table


def summarize_features(
    df: DataFrame, group_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute summary statistics per feature and ``group_col``.

    Returns the row count, zero count, mean, population standard deviation, min, max and exact
    median. The median uses cumulative value frequencies, so no group is held in memory.
    """
    value = F.col("value")
    count = F.col("count")
    total = F.col("total")
    frequencies = materialize(_count_feature_values(df, group_col, features))
    ranked = OrderedGroups.of(frequencies, ["feature", group_col], ["value"]).scan(
        up_to=scans.running_sum(count),
        total=scans.group_sum(count),
        value_sum=scans.group_sum(value * count),
    )
    mean = F.col("value_sum") / total
    lower_median, upper_median = (
        F.min(F.when(F.col("up_to") > floor_div(n, 2), value))
        for n in (total - 1, total)
    )
    is_constant = F.count("*") == 1
    stddev = F.sqrt(F.sum(count * (value - mean) ** 2) / F.max(total))
    return ranked.rows.groupBy("feature", group_col).agg(
        F.max(total).alias("row_count"),
        F.sum(F.when(value == 0, count).otherwise(0)).alias("zero_count"),
        F.when(is_constant, F.max(value)).otherwise(F.max(mean)).alias("mean"),
        F.when(is_constant, 0.0).otherwise(stddev).alias("deviation"),
        F.min(value).alias("minimum"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value).alias("maximum"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, returning null where either column is constant."""
    numeric_df = materialize(df.select(*columns))
    matrix = None
    if len(numeric_df.take(2)) == 2:
        vectors = numeric_df.select(array_to_vector(F.array(*columns)).alias("vector"))
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray().clip(-1, 1)

    def get_coefficient(i: int, j: int) -> float | None:
        return (
            None if matrix is None or math.isnan(matrix[i, j]) else float(matrix[i, j])
        )

    pairs = combinations(range(len(columns)), 2)
    return create_literal_table(
        df.sparkSession,
        [(columns[i], columns[j], get_coefficient(i, j)) for i, j in pairs],
        "feature_a string, feature_b string, correlation double",
    )


def compute_ks_drift(
    df: DataFrame, period_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between consecutively numbered periods."""
    value, count = F.col("value"), F.col("count")
    period_projections = [
        {period_col: F.col(period_col), "now": count, "before": 0},
        {period_col: F.col(period_col) + 1, "now": 0, "before": count},
    ]
    paired_counts = materialize(
        _count_feature_values(df.where(F.isnotnull(period_col)), period_col, features)
        .select("feature", "value", stack_rows(period_projections))
        .groupBy("feature", period_col, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    ranked = OrderedGroups.of(paired_counts, ["feature", period_col], ["value"]).scan(
        now_up_to=scans.running_sum("now"),
        before_up_to=scans.running_sum("before"),
        row_count=scans.group_sum("now"),
        previous_count=scans.group_sum("before"),
    )
    row_count = F.col("row_count")
    previous_count = F.col("previous_count")
    cdf_diff = F.abs(
        F.col("now_up_to") / row_count - F.col("before_up_to") / previous_count
    )
    return (
        ranked.rows.where((row_count > 0) & (previous_count > 0))
        .groupBy("feature", period_col, row_count, previous_count)
        .agg(
            (F.sum(value * F.col("now")) / row_count).alias("mean"),
            (F.sum(value * F.col("before")) / previous_count).alias("previous_mean"),
            F.max(cdf_diff).alias("distance"),
        )
    )


def _count_feature_values(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    values = [F.col(name).cast("double").alias(name) for name in features]
    return (
        df.unpivot(group_col, values, "feature", "value")
        .groupBy("feature", group_col, "value")
        .count()
    )
