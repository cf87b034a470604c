"""Verify that jobs use each table's stored schema and never fill in missing columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bounceback.plans import (
    cohort,
    evaluation,
    exports,
    features,
    feed,
    preparation,
    rates,
    training,
)
from tests.support import make_arrow_table, to_sorted_tuples, write_hospital_tables


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (cohort.follow_up_labels, "patients", "deathdate"),
        (evaluation.outreach_worklist, "encounters", "organization"),
        (evaluation.paired_model_differences, "risk_scores", "scored_at"),
        (exports.export_integrity_audit, "observations", "encounter"),
        (features.active_medications_at_discharge, "medications", "start_time"),
        (features.active_medications_at_discharge, "medications", "code"),
        (features.latest_observations_at_discharge, "observations", "reading"),
        (features.point_in_time_totals, "medications", "start_time"),
        (feed.upsert_encounter_feed, "encounters", "organization"),
        (rates.organization_observed_expected, "encounters", "organization"),
        (training.coded_history_risk_factors, "procedure_records", "code"),
        (training.temporal_backtest, "medications", "start_time"),
    ],
)
def test_job_raises_error_naming_missing_required_column(
    spark, tmp_path, job, table, column
):
    data_dir = write_hospital_tables(tmp_path)
    pq.write_table(
        make_arrow_table(table, []).drop_columns(column), tmp_path / f"{table}.parquet"
    )
    with pytest.raises(ValueError, match=f"{table} lacks required columns: {column}"):
        job(spark, data_dir)


@pytest.fixture
def reshaped(tmp_path):
    """Write an export with two columns added to conditions and one dropped from medications."""
    data_dir = write_hospital_tables(tmp_path)
    conditions = make_arrow_table("conditions", [{"patient": "p"}] * 4)
    extended_conditions = conditions.append_column(
        "note.id", pa.array([1, 2, 3, 3])
    ).append_column("count", pa.array([0] * 4))
    pq.write_table(extended_conditions, tmp_path / "conditions.parquet")
    medications = make_arrow_table("medications", []).drop_columns("dispenses")
    pq.write_table(medications, tmp_path / "medications.parquet")
    return data_dir


def test_duplicate_check_includes_undeclared_columns(spark, reshaped):
    findings = to_sorted_tuples(exports.export_integrity_audit(spark, reshaped))
    assert ("conditions", "repeated_row", 1, 4) in findings


def test_table_shapes_use_stored_schema(spark, reshaped):
    shapes = to_sorted_tuples(preparation.study_table_shapes(spark, reshaped))
    assert {
        ("conditions", 4, 8),
        ("medications", 0, 6),
        ("feature_table", 0, 23),
    } < set(shapes)
