"""The 17 features that describe an admission.

Every other table is reduced to one row per patient or encounter before it is joined, and the
patient joins reuse the shuffle that orders the timelines.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import (
    READMISSION_WINDOW_DAYS,
    age_in_years,
    polypharmacy_flag,
    weekend_flag,
)
from bounceback.functions.times import MICROS_PER_DAY, timestamp_ntz_literal, whole_days
from bounceback.operators.cohort import (
    LABEL,
    select_admissions,
    drop_last_admission,
    filter_cohort,
    build_patient_timelines,
    with_next_admission,
)
from bounceback.operators.comorbidity import build_condition_history, high_risk_count
from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.trailing import with_trailing_counts
from bounceback.sources.tables import ClinicalTables

LOOKBACK_DAYS = (30, 90, 180, 365)
CATEGORICAL_FEATURES = ("gender", "race", "ethnicity")
MISSING_CATEGORY = "0"

# Input columns for every model, in feature vector order.
FEATURES = (
    "age_at_admission",
    "length_of_stay",
    *(f"prior_admits_{days}" for days in LOOKBACK_DAYS),
    "high_risk_conditions",
    "total_conditions",
    "total_medications",
    "polypharmacy",
    "num_procedures",
    "day_of_week",
    "month",
    "is_weekend",
    *CATEGORICAL_FEATURES,
)


def count_by(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count rows per non-null ``key`` into ``output_col``, including duplicates."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(output_col))
    )


def count_medications(medications: DataFrame) -> DataFrame:
    """Count medication records per patient across all dates, including refills."""
    return count_by(medications, "patient", "total_medications")


def count_procedures(procedure_records: DataFrame) -> DataFrame:
    """Count procedure records per encounter ``id``."""
    counts = count_by(procedure_records, "encounter", "num_procedures")
    return counts.withColumnRenamed("encounter", "id")


def project_demographics(patients: DataFrame) -> DataFrame:
    """Select the birth date and categorical features, keyed by ``patient``."""
    return patients.select(
        F.col("id").alias("patient"), "birthdate", *CATEGORICAL_FEATURES
    )


def build_patient_profiles(
    patients: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Join the patient-level feature inputs, including patients missing from ``patients``."""
    return (
        project_demographics(patients)
        .join(build_condition_history(conditions), "patient", "full")
        .join(count_medications(medications), "patient", "full")
    )


def with_prior_admissions(
    timelines: OrderedGroups, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> OrderedGroups:
    """Add ``prior_admits_N``, counting admissions that began strictly earlier by at most N days."""
    lookback_micros = {
        f"prior_admits_{days}": days * MICROS_PER_DAY for days in lookback_days
    }
    return with_trailing_counts(timelines, lookback_micros)


def age_at_admission() -> Column:
    """Return the age in years at ``start_time``. Requires a ``birthdate`` column."""
    return age_in_years(F.col("birthdate"), F.col("start_time"))


def stay_features() -> dict[str, Column]:
    """Return the length of stay and the calendar features of ``start_time`` (Monday is day 0)."""
    start = F.col("start_time")
    return {
        "length_of_stay": whole_days(start, F.col("stop_time")),
        "day_of_week": F.weekday(start),
        "month": F.month(start),
        "is_weekend": weekend_flag(start),
    }


def risk_factors() -> dict[str, Column]:
    """Return the features derived from the patient profile joined to an admission."""
    return {
        "age_at_admission": age_at_admission(),
        "high_risk_conditions": high_risk_count(),
        "polypharmacy": polypharmacy_flag(F.col("total_medications")),
    }


def fill_zero(rows: DataFrame) -> DataFrame:
    """Fill nulls in the feature columns present: 0 for numeric, ``'0'`` for categorical."""
    feature_cols = [name for name in FEATURES if name in rows.columns]
    return rows.fillna(
        {
            name: MISSING_CATEGORY if name in CATEGORICAL_FEATURES else 0
            for name in feature_cols
        }
    )


def assemble_features(admissions: DataFrame, procedure_counts: DataFrame) -> DataFrame:
    """Assemble all 17 features and fill nulls.

    ``admissions`` must already include the admission history and patient profile columns.
    """
    features_df = admissions.withColumns({**risk_factors(), **stay_features()})
    return fill_zero(features_df.join(procedure_counts, "id", "left"))


def build_admission_features(
    tables: ClinicalTables, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Build the features and label for every admission, including each patient's last.

    ``total_conditions``, ``total_medications`` and ``polypharmacy`` use the patient's full history,
    including records after the admission. This data leakage inflates measured model performance.
    Use ``bounceback.operators.as_of.count_records_at_admission`` for point-in-time counts.
    """
    timelines = build_patient_timelines(select_admissions(tables.encounters))
    admissions = (
        with_next_admission(with_prior_admissions(timelines), window_days)
        .attach(project_demographics(tables.patients))
        .attach(build_condition_history(tables.conditions))
        .attach(count_medications(tables.medications))
    )
    return assemble_features(
        admissions.rows, count_procedures(tables.procedure_records)
    ).select(
        "id",
        "patient",
        "start_time",
        "stop_time",
        "days_to_next",
        "is_last",
        *FEATURES,
        LABEL,
    )


def feature_table(
    tables: ClinicalTables, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Build the features and label for the index admissions, leaving categories unencoded."""
    return drop_last_admission(build_admission_features(tables, window_days))


def summarize_patients(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each registered patient's age at ``as_of`` (default now) and lifetime record counts."""
    reference_time = timestamp_ntz_literal(as_of) if as_of else F.localtimestamp()
    age = age_in_years(F.col("birthdate"), reference_time)
    return (
        patients.select(F.col("id").alias("patient"), age.alias("age"))
        .join(
            count_by(filter_cohort(encounters), "patient", "admissions"),
            "patient",
            "left",
        )
        .join(count_by(conditions, "patient", "total_conditions"), "patient", "left")
        .join(count_medications(medications), "patient", "left")
        .fillna(0, ["admissions", "total_conditions", "total_medications"])
        .withColumn("polypharmacy", polypharmacy_flag(F.col("total_medications")))
    )
