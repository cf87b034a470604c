"""Readmission rates, overall and by dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.clinical import readmission_flag
from bounceback.functions.rows import stack_rows
from bounceback.functions.times import month_start
from bounceback.operators.cohort import (
    LABEL,
    drop_last_admission,
    filter_cohort,
    index_admissions,
    build_labelled_timelines,
)
from bounceback.operators.comorbidity import (
    HIGH_RISK_KEYWORDS,
    build_condition_history,
    high_risk_count,
    condition_flags_at_admission,
)
from bounceback.operators.features import (
    CATEGORICAL_FEATURES,
    age_at_admission,
    fill_zero,
    project_demographics,
)
from bounceback.operators.ranking import top_k

COMPARED_WINDOW_DAYS = (7, 14, 30, 60, 90)


def summarize_readmissions(encounters: DataFrame) -> DataFrame:
    """Return one row with admission, index admission and readmission counts, and the rate."""
    return _with_readmission_rate(
        build_labelled_timelines(encounters).rows.agg(*_admission_count_aggs())
    )


def summarize_labelled_admissions(
    encounters: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Like ``summarize_readmissions``, but reuse ``labelled`` index admissions to avoid a sort."""
    unlabelled = filter_cohort(encounters).select(F.lit(None).cast("int").alias(LABEL))
    counts = unlabelled.union(labelled.select(LABEL)).agg(
        F.count_if(F.isnull(LABEL)).alias("admissions"),
        F.count(LABEL).alias("index_admissions"),
        F.count_if(F.col(LABEL) == 1).alias("readmissions"),
    )
    return _with_readmission_rate(counts)


def compute_rate_by_window(
    encounters: DataFrame, window_days: Sequence[int] = COMPARED_WINDOW_DAYS
) -> DataFrame:
    """Compute the readmission rate per encounter class and readmission window length."""
    readmission_aggs = {
        days: F.sum(readmission_flag(F.col("days_to_next"), days))
        for days in window_days
    }
    counts = (
        index_admissions(encounters)
        .groupBy("encounterclass")
        .agg(
            F.count("*").alias("index_admissions"),
            *(
                total.alias(f"within_{days}")
                for days, total in readmission_aggs.items()
            ),
        )
    )
    per_window = stack_rows(
        {"window_days": days, "readmissions": F.col(f"within_{days}")}
        for days in readmission_aggs
    )
    return _with_readmission_rate(
        counts.select("*", per_window).select(
            "window_days", "encounterclass", "index_admissions", "readmissions"
        )
    )


def compute_rate_by_month(
    encounters: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Compute the rate per admission month and the pooled rate over trailing calendar months."""
    monthly_counts = (
        index_admissions(encounters)
        .where(F.isnotnull("start_time"))
        .groupBy(month_start(F.col("start_time")).alias("month"))
        .agg(F.count("*").alias("admitted"), F.sum(LABEL).alias("readmitted"))
    )
    is_current_month = F.col("ahead") == 0
    pooled = (
        monthly_counts.withColumn(
            "ahead", F.explode(F.lit(list(range(trailing_months))))
        )
        .groupBy(F.add_months("month", "ahead").alias("admission_month"))
        .agg(
            F.sum(F.when(is_current_month, F.col("admitted"))).alias(
                "index_admissions"
            ),
            F.sum(F.when(is_current_month, F.col("readmitted"))).alias("readmissions"),
            (F.sum("readmitted") / F.sum("admitted")).alias("trailing_rate"),
        )
        .where(F.isnotnull("index_admissions"))
    )
    return _with_readmission_rate(pooled).select(
        "admission_month",
        "index_admissions",
        "readmissions",
        "readmission_rate",
        "trailing_rate",
    )


def compute_rate_by_demographics(
    encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute the rate over a cube of the demographic categories; null means all values.

    Each patient belongs to exactly one cell at the finest grain, so patient counts are additive
    like the other measures.
    """
    measures = ("index_admissions", "readmissions", "patient_count")
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    cell_counts = (
        _count_admissions_by_patient(encounters)
        .where(F.col("index_admissions") > 0)
        .join(project_demographics(patients), "patient", "left")
        .transform(fill_zero)
        .withColumn("patient_count", F.lit(1))
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(*sum_aggs)
    )
    return _with_readmission_rate(
        cell_counts.cube(*CATEGORICAL_FEATURES).agg(*sum_aggs)
    ).select(
        *CATEGORICAL_FEATURES,
        "index_admissions",
        "readmissions",
        "readmission_rate",
        "patient_count",
    )


def compute_rate_by_condition(
    encounters: DataFrame,
    conditions: DataFrame,
    keywords: Sequence[str] = HIGH_RISK_KEYWORDS,
) -> DataFrame:
    """Compute counts with and without each high-risk condition, and the readmission risk ratio."""
    timelines = build_labelled_timelines(encounters).attach(
        build_condition_history(conditions, keywords)
    )
    is_readmitted = F.col(LABEL) == 1
    contingency_tables = (
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(has_condition).alias("with_count"),
            F.count_if(has_condition & is_readmitted).alias("with_readmitted"),
            F.count_if(~has_condition).alias("without_count"),
            F.count_if(~has_condition & is_readmitted).alias("without_readmitted"),
        )
        for keyword, has_condition in condition_flags_at_admission(keywords).items()
    )
    risk_ratio = F.try_divide(
        F.try_divide("with_readmitted", "with_count"),
        F.try_divide("without_readmitted", "without_count"),
    )
    return (
        drop_last_admission(timelines.rows)
        .agg(F.array(*contingency_tables).alias("tables"))
        .select(F.inline("tables"))
        .withColumn("risk_ratio", risk_ratio)
    )


def compute_observed_vs_expected(
    encounters: DataFrame, patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compare observed and expected readmissions per organization by indirect standardization.

    Strata are defined by encounter class, age decade and number of high-risk conditions. Rows are
    pre-aggregated, so each stratum's window partition has only one row per organization.
    """
    timelines = (
        build_labelled_timelines(encounters, carry=["organization"])
        .attach(project_demographics(patients))
        .attach(build_condition_history(conditions))
    )
    stratum_window = Window.partitionBy("encounterclass", "decade", "conditions")
    stratum_rate = F.sum("observed").over(stratum_window) / F.sum("admitted").over(
        stratum_window
    )
    return (
        drop_last_admission(timelines.rows)
        .groupBy(
            "organization",
            "encounterclass",
            F.floor(F.zeroifnull(age_at_admission()) / 10).alias("decade"),
            high_risk_count().alias("conditions"),
        )
        .agg(F.count("*").alias("admitted"), F.sum(LABEL).alias("observed"))
        .withColumn("expected", F.col("admitted") * stratum_rate)
        .where(F.isnotnull("organization"))
        .groupBy("organization")
        .agg(
            F.sum("admitted").alias("index_admissions"),
            F.sum("observed").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("observed_to_expected", F.try_divide("observed", "expected"))
    )


def find_most_readmitted_patients(encounters: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` patients by readmission count, with their share of all readmissions."""
    # Include the rollup's grand total as an extra row, ranked first, to avoid a second pass.
    counts_with_total = (
        build_labelled_timelines(encounters)
        .rows.rollup("patient")
        .agg(*_admission_count_aggs())
        .where(F.col("readmissions") > 0)
    )
    sort_order = [
        F.isnotnull("patient"),
        F.desc("readmissions"),
        F.desc("admissions"),
        F.asc("patient"),
    ]
    total = F.first("readmissions").over(Window.orderBy("place"))
    return (
        top_k(counts_with_total, sort_order, k + 1)
        .select(
            (F.col("place") - 1).alias("place"),
            "patient",
            "admissions",
            "readmissions",
            (F.col("readmissions") / total).alias("share_of_readmissions"),
        )
        .where(F.isnotnull("patient"))
    )


def _admission_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("admissions"),
        F.count_if(~F.col("is_last")).alias("index_admissions"),
        F.count_if(F.col(LABEL) == 1).alias("readmissions"),
    ]


def _count_admissions_by_patient(encounters: DataFrame) -> DataFrame:
    return (
        build_labelled_timelines(encounters)
        .rows.groupBy("patient")
        .agg(*_admission_count_aggs())
    )


def _with_readmission_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "readmission_rate", F.try_divide("readmissions", "index_admissions")
    )
