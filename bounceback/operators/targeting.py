"""Cumulative gains, lift and net benefit of targeting an outreach programme by model score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.integers import ceil_div, floor_div
from bounceback.operators import scans
from bounceback.operators.cases import BY_MODEL
from bounceback.operators.cohort import LABEL
from bounceback.operators.ordered import OrderedGroups
from bounceback.workspace import materialize

# Risk thresholds at which a programme might consider an intervention worth its cost.
RISK_THRESHOLDS = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5)

_NUM_DECILES = 10


def compute_capture_by_decile(
    cases: DataFrame, group_cols: Sequence[str] = BY_MODEL, key_col: str = "encounter"
) -> DataFrame:
    """Compute cases, positives, cumulative capture and lift per decile of descending score.

    Ties are broken by ``key_col``, which must determine the label. Duplicate cases may be
    collapsed into one run, and a run that spans a decile boundary is split between the deciles.
    """
    runs = materialize(cases.select(*group_cols, "score", key_col, LABEL)).withColumns(
        {"descending": -F.col("score"), "length": F.lit(1)}
    )
    ranked = OrderedGroups.of(
        runs, group_cols, ["descending", key_col], merge_ties={"length": F.sum}
    ).scan(end=scans.running_sum("length"), total=scans.group_sum("length"))

    run_end = F.col("end")
    total = F.col("total")
    decile_index = F.col("tenth")
    run_start = run_end - F.col("length")
    decile_indices = F.sequence(
        floor_div(_NUM_DECILES * run_start, total),
        floor_div(_NUM_DECILES * (run_end - 1), total),
    )
    decile_start = ceil_div(decile_index * total, _NUM_DECILES)
    decile_end = ceil_div((decile_index + 1) * total, _NUM_DECILES)
    overlap = F.least(run_end, decile_end) - F.greatest(run_start, decile_start)
    deciles = (
        ranked.rows.withColumn("tenth", F.explode(decile_indices))
        .where(overlap > 0)
        .groupBy(*group_cols, (decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.sum(overlap).alias("cases"),
            F.sum(overlap * F.col(LABEL)).alias("positives"),
            F.min("score").alias("lowest_score"),
        )
    )

    group_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("positives").over(group_window)
    cumulative_positives = F.sum("positives").over(group_window.orderBy("decile"))
    base_rate = total_positives / F.sum("cases").over(group_window)
    return deciles.withColumns(
        {
            "captured_share": F.try_divide(cumulative_positives, total_positives),
            "lift": F.try_divide(F.col("positives") / F.col("cases"), base_rate),
        }
    )


def compute_net_benefit(
    cases: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    thresholds: Sequence[float] = RISK_THRESHOLDS,
) -> DataFrame:
    """Compute the decision curve (Vickers and Elkin, 2006) and the treat-all baseline.

    Net benefit is true positives minus false positives weighted by the threshold odds, per case.
    A model is useful at a threshold only if its net benefit exceeds both the baseline and 0.
    """
    if not all(0 <= threshold < 1 for threshold in thresholds):
        raise ValueError(f"thresholds must be at least 0 and below 1, not {thresholds}")
    is_positive = F.col(LABEL) == 1
    threshold_counts = (
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if((F.col("score") >= threshold) & is_positive).alias("tp"),
            F.count_if((F.col("score") >= threshold) & ~is_positive).alias("fp"),
        )
        for threshold in thresholds
    )
    odds = F.col("threshold") / (1 - F.col("threshold"))
    base_rate = F.col("rate")
    return (
        cases.groupBy(*group_cols)
        .agg(
            F.count("*").alias("cases"),
            F.avg(LABEL).alias("rate"),
            F.array(*threshold_counts).alias("at"),
        )
        .select(*group_cols, F.inline("at"), "cases", "rate")
        .withColumn("net_benefit", (F.col("tp") - F.col("fp") * odds) / F.col("cases"))
        .withColumn("treat_all_benefit", base_rate - (1 - base_rate) * odds)
        .drop("rate")
    )
