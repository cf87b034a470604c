"""Admission cohort jobs: timelines, readmission labels and related timeline analyses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS
from bounceback.operators import as_of, cohort, episodes
from bounceback.operators.cohort import LABEL
from bounceback.operators.scans import row_number
from bounceback.sources.tables import read_table

# Default data cutoff: records are assumed to be complete up to this timestamp.
DATA_END = datetime(2025, 1, 1)


def label_readmissions(
    spark: SparkSession, data_dir: str, window: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Label each index admission by whether the next began 1 to ``window`` days after discharge."""
    return cohort.index_admissions(
        read_table(spark, data_dir, "encounters"), window
    ).select(
        "id",
        "patient",
        "start_time",
        "stop_time",
        "next_admission",
        "days_to_next",
        LABEL,
    )


def admission_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's admissions chronologically, link each to the next and flag the last."""
    timelines = cohort.build_labelled_timelines(
        read_table(spark, data_dir, "encounters")
    )
    return timelines.scan(seq=row_number()).rows.select(
        "id",
        "patient",
        "encounterclass",
        "start_time",
        "seq",
        "next_id",
        "next_admission",
        "is_last",
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the encounters and patients remaining after each cohort filter, for a flow diagram."""
    return cohort.compute_attrition(read_table(spark, data_dir, "encounters"))


def follow_up_labels(
    spark: SparkSession, data_dir: str, data_end: datetime = DATA_END
) -> DataFrame:
    """Assign an outcome to every admission, including each patient's last.

    Deaths and censored follow-up are distinguished from negative outcomes.
    """
    patients = read_table(spark, data_dir, "patients", needs=["deathdate"])
    encounters = read_table(spark, data_dir, "encounters")
    return episodes.classify_follow_up_outcomes(encounters, patients, data_end)


def post_discharge_follow_up(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = as_of.FOLLOW_UP_CLASSES,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Count visits after each discharge and before any readmission to find gaps in follow-up."""
    return as_of.summarize_follow_up_visits(
        read_table(spark, data_dir, "encounters"), classes, window
    )


def time_to_next_admission_curve(
    spark: SparkSession, data_dir: str, data_end: datetime = DATA_END
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time from discharge to the next admission."""
    return episodes.compute_survival_curve(
        read_table(spark, data_dir, "encounters"), data_end
    )


def merged_hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transfers and same-day readmissions into stays and label readmissions between stays."""
    return episodes.merge_stays(read_table(spark, data_dir, "encounters"))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List chains of consecutive readmissions, each with its start, end and length."""
    return episodes.find_readmission_chains(read_table(spark, data_dir, "encounters"))
