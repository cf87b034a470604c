"""Streaming labels, risk factors and scores for admissions, which may arrive out of order.

Patient history is unbounded, so it is kept in a stored table rather than in per-key streaming
state. Each micro-batch looks up the affected patients and reruns the batch operators on them.
Each encounter must arrive only once; send corrections and duplicates through the encounter feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.times import MICROS_PER_DAY, epoch_micros_nulls_last
from bounceback.models.deployment import Scorer
from bounceback.operators import features
from bounceback.operators.cohort import (
    LABEL,
    START_EPOCH_COL,
    drop_last_admission,
    filter_cohort,
    build_patient_timelines,
    with_next_admission,
)
from bounceback.operators.skew import skew_aware_join
from bounceback.streaming.base import StaticLookupTable, StreamJob

_ADMISSION_SCHEMA = (
    "id string, patient string, start_time timestamp_ntz, stop_time timestamp_ntz"
)


class _AdmissionJob(StreamJob):
    """Base class for jobs that process the admissions in an encounter stream."""

    source_table = "encounters"

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_cohort(df).select("id", "patient", "start_time", "stop_time")


class ReadmissionLabels(_AdmissionJob):
    """Maintains a label per index admission; a new admission also relabels the preceding one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = self._append_table(
            "admissions", _ADMISSION_SCHEMA, lookup_key="patient"
        )
        self._labels = self._keyed_table(
            "labels",
            "id string, patient string, next_admission timestamp_ntz, "
            f"days_to_next int, {LABEL} int",
            "id",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._history.append(batch_id, batch_df).withColumn(
            "is_new", F.lit(True)
        )
        existing_df = self._history.find(new_df, before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        timelines = build_patient_timelines(new_df.unionByName(existing_df))
        labelled = with_next_admission(timelines, also=["is_new"]).rows
        updates = labelled.where(F.col("is_new") | F.col("next_is_new"))
        self._labels.merge(batch_id, drop_last_admission(updates))

    def result(self) -> DataFrame:
        return self._labels.read()


class AdmissionRiskFactors(_AdmissionJob):
    """Appends admissions enriched with risk factors.

    ``profiles`` is a static DataFrame from ``features.build_patient_profiles``.
    """

    def __init__(self, spark: SparkSession, folder: str, profiles: DataFrame):
        super().__init__(spark, folder)
        self._profiles = StaticLookupTable(lambda: profiles, "patient")
        self._enriched = self._append_table(
            "risk_factors",
            "id string, patient string, age_at_admission double, high_risk_conditions int, "
            "total_conditions long, total_medications long, polypharmacy int",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        admissions = skew_aware_join(
            batch_df, self._profiles.find(batch_df), "patient", "left"
        )
        self._enriched.append(
            batch_id,
            features.fill_zero(admissions.withColumns(features.risk_factors())),
        )

    def result(self) -> DataFrame:
        return self._enriched.read()


class DischargeScores(_AdmissionJob):
    """Maintains a risk score per discharge, rescoring those whose history receives late data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        profiles: DataFrame,
        procedure_records: DataFrame,
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._profiles = StaticLookupTable(lambda: profiles, "patient")
        self._procedures = StaticLookupTable(
            lambda: features.count_procedures(procedure_records), "id"
        )
        self._history = self._append_table(
            "admissions", _ADMISSION_SCHEMA, lookup_key="patient"
        )
        self._scores = self._keyed_table(
            "scores",
            "id string, patient string, prior_admits_30 long, prior_admits_365 long, score double",
            "id",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._history.append(batch_id, batch_df)
        history_df = new_df.unionByName(
            self._history.find(new_df, before=batch_id)
        ).persist()
        try:
            self._scores.merge(batch_id, self._rescored(new_df, history_df))
        finally:
            history_df.unpersist()

    def result(self) -> DataFrame:
        return self._scores.read()

    def _rescored(self, new_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Score new admissions and those they affect, given their patients' full histories."""
        start_micros = epoch_micros_nulls_last(F.col("start_time"))
        start_bounds = new_df.groupBy("patient").agg(
            F.min(start_micros).alias("first_arrival"),
            F.max(start_micros).alias("last_arrival"),
        )
        lookback_micros = max(features.LOOKBACK_DAYS) * MICROS_PER_DAY
        first = F.col("first_arrival")
        last = F.col("last_arrival")
        timelines = (
            build_patient_timelines(history_df)
            .attach(start_bounds, "inner")
            .where(
                F.col(START_EPOCH_COL).between(
                    first - lookback_micros, last + lookback_micros
                )
            )
        )
        affected = (
            features.with_prior_admissions(timelines)
            .where((F.col(START_EPOCH_COL) >= first) & F.isnotnull("stop_time"))
            .attach(self._profiles.find(new_df))
        )
        features_df = features.assemble_features(
            affected.rows, self._procedures.find(history_df)
        )
        return self._scorer.score(features_df)
