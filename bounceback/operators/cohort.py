"""Cohort selection and readmission labelling.

An *admission* is an inpatient or emergency encounter with a non-null patient key. An *index
admission* is any admission except the patient's last, so its next admission is known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS, readmission_flag
from bounceback.functions.rows import stack_rows
from bounceback.functions.times import epoch_micros_nulls_last, whole_days
from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.scans import Scan, next_row

# The encounter classes that count as a hospital admission, matched exactly.
ADMISSION_CLASSES = ("inpatient", "emergency")

LABEL = "readmitted_30"
START_EPOCH_COL = "_moment"


def has_admission_class(classes: Sequence[str] = ADMISSION_CLASSES) -> Column:
    """Check whether the encounter class is in ``classes`` (case- and whitespace-sensitive)."""
    return F.col("encounterclass").isin(*classes)


def filter_cohort(
    encounters: DataFrame, classes: Sequence[str] = ADMISSION_CLASSES
) -> DataFrame:
    """Filter ``encounters`` to admissions."""
    return encounters.where(has_admission_class(classes) & F.col("patient").isNotNull())


def select_admissions(encounters: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select each admission's ids, class and timestamps, plus the extra columns in ``carry``."""
    columns = ("id", "patient", "encounterclass", "start_time", "stop_time", *carry)
    return filter_cohort(encounters).select(*columns)


def build_patient_timelines(admissions: DataFrame) -> OrderedGroups:
    """Order each patient's admissions by start time (nulls last), breaking ties by id."""
    with_epoch = admissions.withColumn(
        START_EPOCH_COL, epoch_micros_nulls_last(F.col("start_time"))
    )
    return OrderedGroups.of_costly(with_epoch, ["patient"], [START_EPOCH_COL, "id"])


def with_next_admission(
    timelines: OrderedGroups,
    window: int = READMISSION_WINDOW_DAYS,
    also: Sequence[str] = (),
    **other_scans: Scan,
) -> OrderedGroups:
    """Add ``next_id``, ``next_admission``, ``is_last``, ``days_to_next`` and the label.

    Only the very next admission counts: if it overlaps or follows within a day, the label is 0
    even when a later one falls inside the window. The label keeps its name for any ``window``.
    Each column in ``also`` is fetched from the next admission too, as ``next_<name>``, and
    ``other_scans`` are computed in the same pass.
    """
    next_record = F.col("_next")
    return (
        timelines.scan(_next=next_row("id", "start_time", *also), **other_scans)
        .with_columns(
            next_id=next_record["id"],
            next_admission=next_record["start_time"],
            is_last=next_record.isNull(),
            days_to_next=whole_days(F.col("stop_time"), next_record["start_time"]),
            **{f"next_{name}": next_record[name] for name in also},
        )
        .with_columns(**{LABEL: readmission_flag(F.col("days_to_next"), window)})
    )


def build_labelled_timelines(
    encounters: DataFrame,
    window: int = READMISSION_WINDOW_DAYS,
    carry: Sequence[str] = (),
) -> OrderedGroups:
    """Label every admission in ``encounters``, including each patient's last."""
    return with_next_admission(
        build_patient_timelines(select_admissions(encounters, carry)), window
    )


def drop_last_admission(admissions: DataFrame) -> DataFrame:
    """Drop each patient's last admission, leaving the index admissions.

    The dropped admissions were never followed by another, so readmission rates over the remaining
    rows are higher than rates over all discharges.
    """
    return admissions.where(~F.col("is_last")).drop("is_last")


def index_admissions(
    encounters: DataFrame,
    window: int = READMISSION_WINDOW_DAYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the labelled index admissions, with the columns from ``select_admissions``."""
    labelled = build_labelled_timelines(encounters, window, carry).rows
    return drop_last_admission(labelled).drop(START_EPOCH_COL, "_next")


def compute_attrition(encounters: DataFrame) -> DataFrame:
    """Count the encounters and patients remaining after each cohort rule, one row per rule."""
    visits = encounters.select(
        "patient",
        F.lit(1).alias("visits"),
        has_admission_class().cast("int").alias("admissions"),
    )
    readmitted = (
        index_admissions(encounters)
        .where(F.col(LABEL) == 1)
        .select("patient", F.col(LABEL).alias("readmissions"))
    )
    per_patient = (
        visits.unionByName(readmitted, allowMissingColumns=True)
        .groupBy("patient")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("visits", "admissions", "readmissions")
            )
        )
    )

    has_patient = F.col("patient").isNotNull()
    admissions = F.col("admissions")
    step_counts = {
        "all_encounters": F.col("visits"),
        "admission_class": admissions,
        "has_patient": F.when(has_patient, admissions),
        "index_admission": F.when(has_patient & (admissions > 0), admissions - 1),
        "readmitted": F.col("readmissions"),
    }
    totals = per_patient.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(step)
            for step, count in step_counts.items()
        ),
        *(
            F.count_if(has_patient & (count > 0)).alias(f"{step}_patients")
            for step, count in step_counts.items()
        ),
    )
    steps = list(step_counts)
    return totals.select(
        stack_rows(
            {
                "step": step_number,
                "step_name": step,
                "encounter_count": F.col(step),
                "patient_count": F.col(f"{step}_patients"),
                "removed": F.col(prev_step) - F.col(step),
            }
            for step_number, (prev_step, step) in enumerate(
                zip([steps[0], *steps], steps), start=1
            )
        )
    )
