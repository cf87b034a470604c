"""Tests for streaming jobs with late-arriving data, duplicate deliveries and restarts."""

import os
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bounceback.models.deployment import Scorer
from bounceback.models.logistic import fit_logistic
from bounceback.operators.encoding import fit_category_codes
from bounceback.operators.features import build_admission_features
from bounceback.plans import cohort, feed_sql, streams, streams_sql
from bounceback.sources.reports import write_tables
from bounceback.sources.tables import read_clinical_tables, read_table
from bounceback.streaming.feed import CurrentEncounters
from bounceback.streaming.inputs import read_stream
from bounceback.workspace import materialize
from tests.samples import make_message, make_visit
from tests.support import (
    make_arrow_table,
    assert_same_table,
    count_rows_read,
    run_sql,
    stop_after_commit,
    stop_before_commit,
    to_sorted_tuples,
    write_hospital_tables,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def write_landing_rows(landing_dir, table_name, *rows):
    write_landing_file(landing_dir, make_arrow_table(table_name, rows))


def write_landing_file(landing_dir, arrow_table):
    """Write a Parquet file atomically so a running stream never sees a partial file."""
    staging_path = landing_dir.parent / "draft.parquet"
    pq.write_table(arrow_table, staging_path)
    staging_path.rename(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.stream_feed_current_encounters, "visits", feed_sql.CURRENT_VISITS),
        (
            streams.stream_daily_class_counts,
            "daily_counts",
            streams_sql.DAILY_CLASS_COUNTS,
        ),
        (streams.stream_readmission_labels, "labels", streams_sql.READMISSION_LABELS),
        (
            streams.stream_admission_risk_factors,
            "risk_factors",
            streams_sql.ADMISSION_RISK_FACTORS,
        ),
        (
            streams.stream_score_monitor,
            "monthly_outcomes",
            streams_sql.MONTHLY_SCORE_OUTCOMES,
        ),
    ],
    ids=["feed", "counts", "labels", "risk_factors", "monitor"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, messy_dir, tmp_path, job, table, statement
):
    for inject_crash in (stop_before_commit, stop_after_commit):
        with inject_crash(table, batch=1), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            job(spark, messy_dir, str(tmp_path))
    assert_same_table(
        job(spark, messy_dir, str(tmp_path)), run_sql(messy_dir, statement)
    )


def test_scoring_with_skewed_patient_key_recovers_after_restart(
    spark, messy_dir, tmp_path, tiny_slices
):
    tables = read_clinical_tables(spark, messy_dir)
    admissions = materialize(build_admission_features(tables))
    scorer = Scorer.fit(
        admissions, fit_category_codes(tables.encounters, tables.patients), fit_logistic
    )
    scorer.save(str(tmp_path / "model"))

    with stop_before_commit("scores", batch=1), pytest.raises(StreamingQueryException):
        streams.stream_discharge_scoring(spark, messy_dir, str(tmp_path))
    stream_result = streams.stream_discharge_scoring(spark, messy_dir, str(tmp_path))
    expected = scorer.score(admissions.where("stop_time IS NOT NULL"))
    assert_same_table(stream_result, expected.select(*stream_result.columns))


def test_multi_file_table_is_replayed_in_batches_without_copying(
    spark, messy_dir, tmp_path
):
    encounters = read_table(spark, messy_dir, "encounters")
    write_tables({"encounters": encounters.repartition(6)}, str(tmp_path))
    counts = streams.stream_daily_class_counts(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_same_table(counts, run_sql(messy_dir, streams_sql.DAILY_CLASS_COUNTS))
    assert len(list(tmp_path.glob("out/backfill_checkpoint/commits/[0-9]*"))) == 3
    assert not (tmp_path / "out" / "replay").exists()


def test_late_arriving_admission_updates_previous_admission_label(
    spark, landing, tmp_path
):
    def run_label_stream():
        labels_df = streams.stream_readmission_labels(
            spark, "", str(tmp_path / "out"), str(landing)
        )
        return to_sorted_tuples(labels_df.select("id", "days_to_next", "readmitted_30"))

    write_landing_rows(
        landing, "encounters", make_visit("first", "p", "2015-01-01", "2015-01-02")
    )
    assert run_label_stream() == []
    write_landing_rows(
        landing, "encounters", make_visit("last", "p", "2016-01-02", None)
    )
    assert run_label_stream() == [("first", 365, 0)]
    write_landing_rows(
        landing, "encounters", make_visit("late", "p", "2015-01-09", "2016-01-01")
    )
    assert run_label_stream() == [("first", 7, 1), ("late", 1, 1)]


def test_live_stream_resumes_from_backfill_and_ingests_files_of_any_age(
    spark, landing, tmp_path
):
    data_dir = write_hospital_tables(
        tmp_path / "in", encounters=[make_visit("a", "p", "2020-01-01", None)]
    )
    run_job = partial(
        streams.stream_daily_class_counts, spark, data_dir, str(tmp_path / "out")
    )
    run_job()
    write_landing_rows(
        landing, "encounters", make_visit("b", "p", "2020-01-01", "2020-01-02")
    )
    assert to_sorted_tuples(
        run_job(str(landing)).select("encounter_count", "open_count")
    ) == [(2, 1)]

    write_landing_rows(
        landing, "encounters", make_visit("c", "p", "2020-01-01", "2020-01-02")
    )
    old_mtime = datetime(2020, 1, 2).timestamp()
    os.utime(landing / "1.parquet", (old_mtime, old_mtime))
    assert to_sorted_tuples(
        run_job(str(landing)).select("encounter_count", "open_count")
    ) == [(3, 1)]
    with pytest.raises(RuntimeError, match="already live"):
        run_job()


def test_incomplete_backfill_blocks_live_stream(spark, messy_dir, landing, tmp_path):
    run_job = partial(
        streams.stream_daily_class_counts, spark, messy_dir, str(tmp_path / "out")
    )
    with stop_before_commit("daily_counts", batch=0), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    with pytest.raises(RuntimeError, match="finish the back-fill"):
        run_job(str(landing))


def test_stale_and_duplicate_messages_do_not_overwrite_or_double_count(
    spark, landing, tmp_path
):
    newer = make_message(5, "e", "right", None, None)
    older = make_message(2, "e", "wrong", None, None)
    # The malformed timestamp is synthetic test data.
    malformed = make_message(9, "e", "p", "soon", None)
    job = CurrentEncounters(spark, str(tmp_path / "out"))
    query = job.start(
        read_stream(spark, str(landing), "encounter_feed"), every="100 milliseconds"
    )
    try:
        for messages in ([newer, malformed], [older, newer, malformed]):
            write_landing_rows(landing, "encounter_feed", *messages)
            query.processAllAvailable()
    finally:
        query.stop()
    visits = job.result().select("id", "last_message_id", "patient", "messages")
    assert to_sorted_tuples(visits) == [("e", 5, "right", 2)]
    assert to_sorted_tuples(job.quarantine().select("start_text", "reason")) == [
        ("soon", "bad_start")
    ]


def test_landing_files_accept_same_column_aliases_and_types_as_batch_tables(
    spark, messy_dir, landing, tmp_path
):
    encounters = pq.read_table(f"{messy_dir}/encounters.parquet")
    renamed = encounters[200:].rename_columns(
        {"start_time": "START", "stop_time": "STOP"}
    )
    as_strings = renamed[200:].cast(
        pa.schema(dict.fromkeys(renamed.column_names, pa.string()))
    )
    for arrow_table in (encounters[:100], encounters[100:200], renamed[:200]):
        write_landing_file(landing, arrow_table)
    pq.write_table(as_strings, landing / "100% text.parquet")

    stream_result = streams.stream_readmission_labels(
        spark, "", str(tmp_path / "out"), str(landing)
    )
    batch_result = cohort.label_readmissions(spark, messy_dir)
    assert_same_table(stream_result, batch_result.select(stream_result.columns))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (streams.stream_readmission_labels, "encounters", "stop_time"),
        (streams.stream_score_monitor, "risk_scores", "scored_at"),
    ],
)
def test_file_missing_required_column_blocks_commit_until_fixed(
    spark, messy_dir, landing, tmp_path, job, table, column
):
    arrow_table = pq.read_table(f"{messy_dir}/{table}.parquet")
    write_landing_file(landing, arrow_table[:100])
    write_landing_file(landing, arrow_table[100:].drop_columns(column))
    run_job = partial(job, spark, messy_dir, str(tmp_path / "out"), str(landing))
    with pytest.raises(
        StreamingQueryException, match=f"1.parquet: .* required columns: {column}"
    ):
        run_job()
    assert not [
        *tmp_path.glob("out/checkpoint/commits/[0-9]*"),
        *tmp_path.rglob("_committed"),
    ]

    pq.write_table(arrow_table[100:], landing / "1.parquet")
    assert_same_table(run_job(), job(spark, messy_dir))


@pytest.mark.parametrize(
    ("job", "tables_looked_up"),
    [
        (streams.stream_readmission_labels, 1),
        (streams.stream_discharge_scoring, 1),
        (streams.stream_feed_current_encounters, 2),
    ],
)
def test_single_row_batch_scans_small_fraction_of_history(
    spark, messy_dir, landing, tmp_path, job, tables_looked_up
):
    history_size = 150_000
    history_df = spark.range(history_size + 1).selectExpr(
        "string(id) AS id",
        "if(id % 3 = 1, 'hot', string(id div 9)) AS patient",
        "'inpatient' AS encounterclass",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id)) AS start_time",
        "start_time AS stop_time",
        "id AS message_id",
        "start_time AS sent_at",
        "string(start_time) AS start_text",
        "start_text AS stop_text",
    )
    arrow_table = history_df.toArrow()
    output_dir = tmp_path / "out"
    if job is streams.stream_discharge_scoring:
        tables = read_clinical_tables(spark, messy_dir)
        codes = fit_category_codes(tables.encounters, tables.patients)
        scorer = Scorer.fit(
            materialize(build_admission_features(tables)), codes, fit_logistic
        )
        scorer.save(str(output_dir / "model"))
    run_job = partial(job, spark, messy_dir, str(output_dir), str(landing))
    write_landing_file(landing, arrow_table[:history_size])
    initial_count = run_job().count()

    write_landing_file(landing, arrow_table[history_size:])
    assert count_rows_read(spark, run_job) < tables_looked_up * history_size / 20
    assert run_job().count() == initial_count + 1
