"""Jobs that derive admission-level and patient-level features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS, polypharmacy_flag
from bounceback.operators import as_of, comorbidity, features
from bounceback.operators.cohort import (
    LABEL,
    select_admissions,
    drop_last_admission,
    index_admissions,
    build_labelled_timelines,
    build_patient_timelines,
    with_next_admission,
)
from bounceback.operators.features import CATEGORICAL_FEATURES, FEATURES, LOOKBACK_DAYS
from bounceback.plans.cohort import DATA_END
from bounceback.sources.tables import read_clinical_tables, read_table


def admission_features(
    spark: SparkSession, data_dir: str, window: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return the 17 model features, with nulls filled, and the label for each index admission."""
    tables = read_clinical_tables(spark, data_dir)
    return features.feature_table(tables, window).select("id", *FEATURES, LABEL)


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add demographics and age to each index admission, keeping those with no patient record."""
    demographics = features.project_demographics(
        read_table(spark, data_dir, "patients")
    )
    timelines = build_labelled_timelines(read_table(spark, data_dir, "encounters"))
    joined = timelines.attach(demographics.withColumn("registered", F.lit(True)))
    return drop_last_admission(joined.rows).select(
        "id",
        "patient",
        F.isnotnull("registered").alias("patient_found"),
        "birthdate",
        *CATEGORICAL_FEATURES,
        features.age_at_admission().alias("age_at_admission"),
    )


def stay_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the length of stay in days and the start weekday and month per index admission."""
    feature_exprs = features.stay_features()
    admissions = index_admissions(read_table(spark, data_dir, "encounters"))
    return admissions.withColumns(feature_exprs).select("id", *feature_exprs)


def prior_admission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the admissions in the 30, 90, 180 and 365 days before each index admission."""
    timelines = features.with_prior_admissions(
        build_patient_timelines(_read_admissions(spark, data_dir))
    )
    return drop_last_admission(with_next_admission(timelines).rows).select(
        "id", "patient", *(f"prior_admits_{days}" for days in LOOKBACK_DAYS)
    )


def high_risk_keyword_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each patient was first diagnosed with each high-risk condition."""
    return comorbidity.compute_keyword_onsets(read_table(spark, data_dir, "conditions"))


def high_risk_conditions_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the high-risk conditions recorded as of each index admission's start."""
    history = comorbidity.build_condition_history(
        read_table(spark, data_dir, "conditions")
    )
    timelines = build_labelled_timelines(
        read_table(spark, data_dir, "encounters")
    ).attach(history)
    return drop_last_admission(timelines.rows).select(
        "id",
        "patient",
        comorbidity.high_risk_count().alias("high_risk_conditions"),
        comorbidity.high_risk_list().alias("keywords"),
    )


def admission_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index admission's procedure count and the patient's all-time record counts."""
    conditions = read_table(spark, data_dir, "conditions")
    timelines = (
        build_labelled_timelines(read_table(spark, data_dir, "encounters"))
        .attach(features.count_by(conditions, "patient", "total_conditions"))
        .attach(features.count_medications(read_table(spark, data_dir, "medications")))
        .with_columns(polypharmacy=polypharmacy_flag(F.col("total_medications")))
    )
    procedure_counts = features.count_procedures(
        read_table(spark, data_dir, "procedure_records")
    )
    utilization = drop_last_admission(timelines.rows).join(
        procedure_counts, "id", "left"
    )
    return features.fill_zero(utilization).select(
        "id",
        "patient",
        "total_conditions",
        "total_medications",
        "polypharmacy",
        "num_procedures",
    )


def patient_age_and_totals(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DATA_END
) -> DataFrame:
    """Return each registered patient's age and admission, condition and medication counts."""
    table_names = ("patients", "encounters", "conditions", "medications")
    return features.summarize_patients(
        *(read_table(spark, data_dir, name) for name in table_names), as_of=as_of_time
    )


def point_in_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split condition and medication totals into counts as of admission and the remainder."""
    totals = as_of.count_records_at_admission(
        _read_admissions(spark, data_dir),
        read_table(spark, data_dir, "conditions"),
        read_table(spark, data_dir, "medications", needs=["start_time"]),
    )
    return drop_last_admission(totals)


def active_medications_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct medications active at discharge, a more accurate polypharmacy measure."""
    required_cols = ["code", "start_time", "stop_time"]
    medications = read_table(spark, data_dir, "medications", required_cols)
    return drop_last_admission(
        as_of.count_drugs_at_discharge(_read_admissions(spark, data_dir), medications)
    )


def latest_observations_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest systolic pressure, glucose and creatinine readings as of each discharge."""
    required_cols = ["patient", "observed_at", "code", "reading"]
    observations = read_table(spark, data_dir, "observations", required_cols)
    readings = as_of.get_latest_readings_at_discharge(
        _read_admissions(spark, data_dir), observations
    )
    return drop_last_admission(readings)


def _read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_admissions(read_table(spark, data_dir, "encounters"))
