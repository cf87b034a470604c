"""Jobs that incrementally update a streaming table and return it.

Each job processes the Parquet files added to ``landing`` since its last run with the same output
folder. If ``landing`` is omitted, the job backfills by replaying the table in ``data_dir`` as
several micro-batches. Incremental runs can then continue from the backfilled state.
"""

from pyspark.sql import DataFrame, SparkSession

from bounceback.models.deployment import Scorer
from bounceback.operators.encoding import fit_category_codes
from bounceback.operators.features import (
    build_admission_features,
    build_patient_profiles,
)
from bounceback.sources import files
from bounceback.sources.tables import read_clinical_tables, read_table
from bounceback.sources.versions import VersionedFolder
from bounceback.streaming.admissions import (
    AdmissionRiskFactors,
    DischargeScores,
    ReadmissionLabels,
)
from bounceback.streaming.base import StreamJob
from bounceback.streaming.counts import DailyClassCounts, ScoreMonitor
from bounceback.streaming.feed import CurrentEncounters
from bounceback.streaming.inputs import read_stream, replay_table
from bounceback.workspace import materialize, resolve_output_folder


def stream_feed_current_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Stream the feed into a table of the latest valid message for each encounter."""
    folder = resolve_output_folder(spark, output_dir, "current-encounters")
    return _run_backfill(CurrentEncounters(spark, folder), data_dir, landing)


def stream_daily_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Aggregate the encounter stream into running counts per day and encounter class."""
    folder = resolve_output_folder(spark, output_dir, "daily-counts")
    return _run_backfill(DailyClassCounts(spark, folder), data_dir, landing)


def stream_readmission_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Stream encounters into a readmission label table, updated for late-arriving admissions."""
    folder = resolve_output_folder(spark, output_dir, "live-labels")
    return _run_backfill(ReadmissionLabels(spark, folder), data_dir, landing)


def stream_admission_risk_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Enrich the admission stream with age, comorbidity and medication risk factors."""
    folder = resolve_output_folder(spark, output_dir, "risk-factors")
    profiles = build_patient_profiles(
        *(
            read_table(spark, data_dir, name)
            for name in ("patients", "conditions", "medications")
        )
    )
    return _run_backfill(
        AdmissionRiskFactors(spark, folder, profiles), data_dir, landing
    )


def stream_discharge_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Score the discharge stream with the model saved under ``model``, training it if missing."""
    folder = resolve_output_folder(spark, output_dir, "discharge-scores")
    tables = read_clinical_tables(spark, data_dir)
    model_folder = files.join(folder, "model")
    if not VersionedFolder(spark, model_folder).versions():
        category_codes = fit_category_codes(tables.encounters, tables.patients)
        Scorer.fit(materialize(build_admission_features(tables)), category_codes).save(
            model_folder
        )
    profiles = build_patient_profiles(
        tables.patients, tables.conditions, tables.medications
    )
    scorer = Scorer.load(spark, model_folder)
    job = DischargeScores(spark, folder, scorer, profiles, tables.procedure_records)
    return _run_backfill(job, data_dir, landing)


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Aggregate the stream of logged scores into monthly confusion matrix counts per model."""
    folder = resolve_output_folder(spark, output_dir, "score-monitor")
    job = ScoreMonitor(spark, folder, read_table(spark, data_dir, "encounters"))
    return _run_backfill(job, data_dir, landing)


def _run_backfill(job: StreamJob, data_dir: str, landing: str | None) -> DataFrame:
    if landing:
        return job.catch_up(read_stream(job.spark, landing, job.source_table))
    replay_folder = files.join(job.folder, "replay")
    return job.backfill(
        replay_table(job.spark, data_dir, job.source_table, replay_folder)
    )
