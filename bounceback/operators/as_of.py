"""Point-in-time features from a patient's records as of an admission or discharge.

Joining admissions to records would produce a cross product per patient. Instead, both are unioned
into one timeline per patient, and each admission takes the running aggregates at its timestamp.
The operators that take admissions return them with ``is_last`` and the new columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS, polypharmacy_flag
from bounceback.functions.integers import flag
from bounceback.functions.rows import stack_rows
from bounceback.functions.text import plain_decimal
from bounceback.functions.times import (
    epoch_micros,
    epoch_micros_nulls_last,
    shift_days,
    whole_days,
)
from bounceback.operators import scans
from bounceback.operators.cohort import START_EPOCH_COL, build_labelled_timelines
from bounceback.operators.ordered import OrderedGroups, TieAggregations
from bounceback.workspace import materialize

DISCHARGE_OBSERVATIONS = ("systolic", "glucose", "creatinine")

# The encounter classes that count as post-discharge care, matched exactly.
FOLLOW_UP_CLASSES = ("ambulatory", "outpatient", "wellness", "home", "virtual")


def count_records_at_admission(
    admissions: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count conditions and medications as of each admission, and later or undated ones separately."""

    def to_events(records: DataFrame, record_type: str) -> DataFrame:
        start_epoch = epoch_micros_nulls_last(F.col("start_time"))
        return records.select(
            "patient", start_epoch.alias(START_EPOCH_COL), F.lit(1).alias(record_type)
        )

    as_of_df = _scan_events_as_of(
        admissions,
        at="start_time",
        events=to_events(conditions, "condition").unionByName(
            to_events(medications, "medication"), allowMissingColumns=True
        ),
        merge_ties={"condition": F.sum, "medication": F.sum},
        conditions_so_far=scans.running_sum("condition"),
        medications_so_far=scans.running_sum("medication"),
        all_conditions=scans.group_sum(F.zeroifnull("condition")),
        all_medications=scans.group_sum(F.zeroifnull("medication")),
    )
    return as_of_df.select(
        "id",
        "is_last",
        "conditions_so_far",
        "medications_so_far",
        polypharmacy_flag(F.col("medications_so_far")).alias("polypharmacy_so_far"),
        (F.col("all_conditions") - F.col("conditions_so_far")).alias(
            "other_conditions"
        ),
        (F.col("all_medications") - F.col("medications_so_far")).alias(
            "other_medications"
        ),
    )


def count_drugs_at_discharge(
    admissions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count the distinct drugs active at discharge; the count is null for an open admission."""
    as_of_df = _scan_events_as_of(
        admissions,
        at="stop_time",
        events=materialize(_compute_drug_count_deltas(medications)),
        merge_ties={"change": F.sum},
        drugs=scans.running_sum("change"),
    )
    active_drugs = F.when(F.col(START_EPOCH_COL).isNotNull(), F.col("drugs"))
    return as_of_df.select(
        "id",
        "is_last",
        active_drugs.alias("active_drugs"),
        polypharmacy_flag(active_drugs).alias("active_polypharmacy"),
    )


def get_latest_readings_at_discharge(
    admissions: DataFrame,
    observations: DataFrame,
    codes: Sequence[str] = DISCHARGE_OBSERVATIONS,
) -> DataFrame:
    """Return the latest numeric reading per code as of discharge; ties go to the largest value."""
    numeric_reading = plain_decimal(F.col("reading"))
    columns = {code: f"reading_{position}" for position, code in enumerate(codes)}
    readings = observations.where(
        F.col("code").isin(*codes) & F.isnotnull("observed_at")
    ).select(
        "patient",
        epoch_micros(F.col("observed_at")).alias(START_EPOCH_COL),
        *(
            F.when(F.col("code") == code, numeric_reading).alias(name)
            for code, name in columns.items()
        ),
    )

    def with_timestamp(name: str) -> Column:
        return F.when(F.isnotnull(name), F.struct(START_EPOCH_COL, name))

    as_of_df = _scan_events_as_of(
        admissions,
        at="stop_time",
        events=readings,
        merge_ties=dict.fromkeys(columns.values(), F.max),
        **{
            f"latest_{name}": scans.preceding_max(with_timestamp(name))
            for name in columns.values()
        },
    )
    return as_of_df.select(
        "id",
        "is_last",
        *(F.col(f"latest_{name}")[name].alias(code) for code, name in columns.items()),
    )


def summarize_follow_up_visits(
    encounters: DataFrame,
    classes: Sequence[str] = FOLLOW_UP_CLASSES,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Return the visit count and first visit between each discharge and the next admission.

    Only visits up to ``window`` whole days after the discharge count. The timeline is scanned in
    reverse, so the running count at each interval boundary covers visits starting at or after it.
    The visit count is the difference between the two boundary counts.
    """
    stop = F.col("stop_time")
    follow_up_end = F.greatest(
        stop, F.least(shift_days(stop, window + 1), "next_admission")
    )
    boundaries = stack_rows(
        [{"time": stop, "sign": 1}, {"time": follow_up_end, "sign": -1}]
    )
    discharges = build_labelled_timelines(encounters).rows.where(stop.isNotNull())
    visits = encounters.where(F.col("encounterclass").isin(*classes)).select(
        "patient", "id", F.col("start_time").alias("time")
    )
    timeline = (
        discharges.select("patient", "id", "next_admission", boundaries)
        .unionByName(
            visits.dropna(subset=["patient", "time"]), allowMissingColumns=True
        )
        .withColumn("backwards", -epoch_micros(F.col("time")))
    )

    # Visits have a null sign, so they sort before a boundary at the same time and count toward it.
    is_visit = F.isnull("sign")
    scanned = OrderedGroups.of(
        materialize(timeline), ["patient"], ["backwards", "sign", "id"]
    ).scan(
        later=scans.running_sum(flag(is_visit)),
        soonest=scans.preceding_min(F.when(is_visit, F.struct("time", "id"))),
    )
    intervals = scanned.rows.where(~is_visit).groupBy("id", "patient", "next_admission")
    visit_counts = intervals.agg(
        F.sum(F.col("sign") * F.col("later")).alias("visit_count"),
        F.min("soonest").alias("soonest"),
        F.min("time").alias("discharged"),
    )
    first_visit = F.when(F.col("visit_count") > 0, F.col("soonest"))
    wait_days = whole_days(F.col("discharged"), first_visit["time"])
    summary = visit_counts.withColumns(
        {"first_visit_id": first_visit["id"], "days_to_first_visit": wait_days}
    )
    return summary.drop("soonest", "discharged")


def _scan_events_as_of(
    admissions: DataFrame,
    at: str,
    events: DataFrame,
    merge_ties: TieAggregations,
    **event_scans: scans.Scan,
) -> DataFrame:
    """Evaluate ``event_scans`` over the patient's events as of each admission's ``at`` timestamp.

    Events have a null id, so they sort before an admission at the same time and count toward it.
    An admission with a null ``at`` sorts first and has no preceding events.
    """
    admission_order = F.struct(
        epoch_micros_nulls_last(F.col("start_time")).alias("start"), "id"
    )
    admission_rows = admissions.select(
        "patient",
        "id",
        epoch_micros(F.col(at)).alias(START_EPOCH_COL),
        admission_order.alias("turn"),
    )
    timeline = admission_rows.unionByName(
        events.where(F.isnotnull("patient")), allowMissingColumns=True
    )
    return (
        OrderedGroups.of_costly(timeline, ["patient"], [START_EPOCH_COL, "id"])
        .cut(merge_ties)
        .scan(last_turn=scans.group_max("turn"), **event_scans)
        .rows.where(F.col("id").isNotNull())
        .withColumn("is_last", F.col("id") == F.col("last_turn")["id"])
    )


def _compute_drug_count_deltas(medications: DataFrame) -> DataFrame:
    """Emit +1 when a patient starts a drug and -1 when the last of its overlapping courses ends."""
    start = F.col("start_time")
    stop = F.col("stop_time")
    course_events = (
        medications.where(
            F.isnotnull("patient") & F.isnotnull("code") & start.isNotNull()
        )
        .where(stop.isNull() | (stop > start))
        .select(
            "patient",
            "code",
            stack_rows([{"time": start, "step": 1}, {"time": stop, "step": -1}]),
        )
        .where(F.isnotnull("time"))
        .select(
            "patient",
            "code",
            epoch_micros(F.col("time")).alias(START_EPOCH_COL),
            "step",
        )
    )
    active_courses = F.col("courses")
    delta = flag(active_courses > 0) - flag(active_courses - F.col("step") > 0)
    return (
        OrderedGroups.of_costly(course_events, ["patient", "code"], [START_EPOCH_COL])
        .cut(merge_ties={"step": F.sum})
        .scan(courses=scans.running_sum("step"))
        .rows.select("patient", START_EPOCH_COL, delta.alias("change"))
        .where(F.col("change") != 0)
    )
