"""Admission timeline analyses: follow-up outcomes, survival, stays and readmission chains."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS, readmission_flag
from bounceback.functions.times import shift_days, timestamp_ntz_literal, whole_days
from bounceback.operators import scans
from bounceback.operators.cohort import (
    LABEL,
    select_admissions,
    filter_cohort,
    build_labelled_timelines,
    build_patient_timelines,
    with_next_admission,
)


def classify_follow_up_outcomes(
    encounters: DataFrame,
    patients: DataFrame,
    data_end: datetime,
    window_days: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Classify each admission's outcome, separating true negatives from incomplete follow-up."""
    deaths = patients.where(F.col("deathdate").isNotNull()).select(
        F.col("id").alias("patient"), "deathdate"
    )
    window_end = shift_days(F.col("stop_time"), window_days + 1)
    outcome = (
        F.when(F.col("stop_time").isNull(), "no_discharge")
        .when(F.col(LABEL) == 1, "readmitted")
        .when(F.col("days_to_next") <= 0, "immediate_return")
        .when(F.col("deathdate") < window_end, "died")
        .when(window_end > timestamp_ntz_literal(data_end), "too_recent")
        .otherwise("not_readmitted")
    )
    admissions = build_labelled_timelines(encounters, window_days).attach(deaths).rows
    return admissions.select(
        "id", "patient", "days_to_next", "is_last", outcome.alias("outcome")
    )


def compute_survival_curve(encounters: DataFrame, data_end: datetime) -> DataFrame:
    """Compute Kaplan-Meier readmission-free survival per encounter class and day since discharge.

    A patient's last admission is censored at ``data_end``. The final window partitions hold one
    row per day, regardless of the number of admissions.
    """
    days_to_censoring = whole_days(F.col("stop_time"), timestamp_ntz_literal(data_end))
    duration = F.when(F.col("is_last"), days_to_censoring).otherwise(
        F.col("days_to_next")
    )
    class_window = Window.partitionBy("encounterclass").rowsBetween(
        Window.unboundedPreceding, 0
    )
    at_risk = F.sum("ended").over(class_window.orderBy(F.desc("days_since_discharge")))
    conditional_survival = 1 - F.col("return_count") / F.col("at_risk")
    return (
        build_labelled_timelines(encounters)
        .rows.groupBy("encounterclass", duration.alias("days_since_discharge"))
        .agg(
            F.count("*").alias("ended"),
            F.count_if(~F.col("is_last")).alias("return_count"),
        )
        .where(F.col("days_since_discharge") >= 1)
        .select(
            "encounterclass",
            "days_since_discharge",
            at_risk.alias("at_risk"),
            "return_count",
        )
        .where(F.col("return_count") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(
                class_window.orderBy("days_since_discharge")
            ),
        )
    )


def merge_stays(
    encounters: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Merge admissions that overlap or are less than a day apart into continuous stays.

    No per-stay aggregation is needed: the first admission of the next stay provides the current
    stay's end time and the cumulative admission count.
    """
    intervals = (
        filter_cohort(encounters)
        .where(F.col("start_time").isNotNull())
        .select(
            "id",
            "patient",
            "start_time",
            F.greatest("start_time", "stop_time").alias("end"),
        )
    )
    previous_max_end = F.col("ended_before")
    stay_starts = (
        build_patient_timelines(intervals)
        .scan(
            seq=scans.row_number(),
            ended_before=scans.preceding_max("end"),
            patient_admissions=scans.group_sum(F.lit(1)),
            patient_end=scans.group_max("end"),
        )
        .where(
            previous_max_end.isNull()
            | (F.col("start_time") >= shift_days(previous_max_end, 1))
        )
        .scan(next_opener=scans.next_row("seq", "start_time", "ended_before"))
    )
    next_stay = F.col("next_opener")
    next_seq = F.coalesce(next_stay["seq"], F.col("patient_admissions") + 1)
    days_to_next = whole_days(next_stay["ended_before"], next_stay["start_time"])
    return stay_starts.rows.select(
        F.col("id").alias("first_id"),
        "patient",
        F.col("start_time").alias("stay_start"),
        F.coalesce(next_stay["ended_before"], "patient_end").alias("stay_end"),
        (next_seq - F.col("seq")).alias("admissions"),
        days_to_next.alias("days_to_next"),
        (days_to_next <= window_days).cast("int").alias(LABEL),
    )


def find_readmission_chains(
    encounters: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Find maximal runs of consecutive admissions linked by readmission.

    Filtering to each chain's first and last admission makes them adjacent rows, so they can be
    paired with a next-row lookup.
    """
    days_since_previous = whole_days(
        F.col("previous")["stop_time"], F.col("start_time")
    )
    lookback_scans = {
        "seq": scans.row_number(),
        "previous": scans.previous_row("stop_time"),
    }
    endpoints = (
        with_next_admission(
            build_patient_timelines(select_admissions(encounters)),
            window_days,
            **lookback_scans
        )
        .where(F.col(LABEL) != readmission_flag(days_since_previous, window_days))
        .scan(far_end=scans.next_row("id", "start_time", "seq"))
    )
    chain_end = F.col("far_end")
    return endpoints.rows.where(F.col(LABEL) == 1).select(
        F.col("id").alias("first_id"),
        "patient",
        F.col("start_time").alias("first_start"),
        chain_end["id"].alias("last_id"),
        chain_end["start_time"].alias("last_start"),
        (chain_end["seq"] - F.col("seq") + 1).alias("admissions"),
    )
