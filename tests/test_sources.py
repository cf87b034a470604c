"""Tests for reading exports and publishing tables. All names and edge-case values are synthetic."""

import csv
import gzip
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bounceback.plans.exports import load_clinical_export
from bounceback.sources.csv_files import SINGLE_LINE_SETTING
from bounceback.sources.formats import FORMATS
from bounceback.sources.reports import publish, read_published, write_tables
from bounceback.sources.tables import read_table
from tests.support import assert_same_table, make_dataframe, settings, to_sorted_tuples

EDGE_CASE_STRINGS = [
    "plain",
    "comma, inside",
    'a "quoted" word',
    '"',
    '""',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "\n",
    "ends in a backslash\\",
    'slash before \\"quote',
    "  padded  ",
    " ",
    "\ttabbed\t",
    'zero byte \0" before a quote',
    "# not a comment",
    "めまい 😀",
    "long " * 20_000,
]

EXPORT_FILES = {
    "patients.csv": "Id,BIRTHDATE,UNUSED,GENDER,RACE,ETHNICITY\np1,1950-03-01,x,F,NA,\n",
    "encounters.csv": (
        "STOP,Id,PATIENT,ENCOUNTERCLASS,START\n"
        "2020-03-08T02:30:00Z,e1,p1,inpatient,2020-03-07T08:00:00-05:00\n"
        ",e2,p1,Inpatient,2020-04-01\n"
    ),
    "conditions.csv": 'PATIENT,START,DESCRIPTION\np1,2019-05-01,"Stroke, ""old""\nnote"\n',
    "medications.csv": "PATIENT,UNUSED\np1,a\np1,a\n",
    "procedures.csv": "ENCOUNTER\n",
    "observations.csv": "UNUSED\na\nb\n",
}


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, content in EXPORT_FILES.items():
        (export_dir / name).write_text(content)
    return export_dir


@pytest.fixture
def awkward(spark):
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 1)
    rows = [
        {"patient": text, "description": text, "start_time": timestamp}
        for text in EDGE_CASE_STRINGS
    ]
    return make_dataframe(spark, "medications", [*rows, {}, {}, {"dispenses": 3}])


@pytest.fixture
def huge_files(spark):
    """Lower the maximum partition size so a small CSV spans as many input splits as a large file."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        yield


@pytest.fixture(params=["one_block", "many_blocks"])
def any_file_size(request):
    if request.param == "many_blocks":
        request.getfixturevalue("huge_files")


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips_edge_case_values(
    spark, awkward, tmp_path, file_format
):
    published = publish({"medications": awkward}, str(tmp_path), file_format)
    assert_same_table(published["medications"], awkward)
    assert_same_table(read_table(spark, str(tmp_path), "medications"), awkward)


def test_columns_are_resolved_by_header_ignoring_order_and_case(spark, export):
    encounters = read_table(spark, str(export), "encounters")
    assert encounters.columns == [
        "id",
        "patient",
        "encounterclass",
        "start_time",
        "stop_time",
    ]
    assert to_sorted_tuples(encounters.select("id", "start_time", "stop_time")) == [
        ("e1", datetime(2020, 3, 7, 8), datetime(2020, 3, 8, 2, 30)),
        ("e2", datetime(2020, 4, 1), None),
    ]


def test_extra_columns_are_kept_only_on_request(spark, export):
    assert "UNUSED" not in read_table(spark, str(export), "patients").columns
    assert (
        read_table(spark, str(export), "patients", keep_extra=True).first().UNUSED
        == "x"
    )


def test_load_writes_and_profiles_typed_tables(spark, export, tmp_path):
    output_dir = str(tmp_path / "loaded")
    profile = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            load_clinical_export(spark, str(export), output_dir)
        )
    }
    birthdate = datetime(1950, 3, 1)
    assert profile["patients", "birthdate"] == (1, 0, 1, None, birthdate, birthdate)
    assert profile["patients", "race"] == (1, 1, 0, 0, None, None)
    assert profile["encounters", "encounterclass"] == (2, 0, 2, 18, None, None)
    assert profile["medications", "patient"] == (2, 0, 1, 4, None, None)
    assert profile["procedure_records", "encounter"] == (0, 0, 0, 0, None, None)
    assert profile["observations", "UNUSED"] == (2, 0, 2, 2, None, None)
    with pytest.raises(
        ValueError, match="observations lacks required columns: observed_at"
    ):
        read_table(spark, output_dir, "observations", needs=["observed_at"])
    assert (
        read_table(spark, output_dir, "conditions").first().description
        == 'Stroke, "old"\nnote'
    )


def test_timestamps_are_read_in_utc_and_numeric_keys_as_strings(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 7 AS patient, TIMESTAMP '2020-03-08T02:30:00Z' AS start"
    )
    write_tables({"medications": source_df}, str(tmp_path))
    loaded_df = read_table(spark, str(tmp_path), "medications").select(
        "patient", "start_time"
    )
    assert to_sorted_tuples(loaded_df) == [("7", datetime(2020, 3, 8, 2, 30))]


def test_error_names_missing_file_or_column(spark, export):
    (export / "patients.csv").write_text("Id,BIRTHDATE,GENDER,ETHNICITY\n")
    with pytest.raises(ValueError, match="patients lacks required columns: race"):
        read_table(spark, str(export), "patients")
    with pytest.raises(FileNotFoundError, match="risk_scores"):
        read_table(spark, str(export), "risk_scores")


def test_malformed_timestamp_fails_load_without_publishing(spark, export, tmp_path):
    (export / "conditions.csv").write_text(
        "PATIENT,START,DESCRIPTION\np1,2023-02-29,x\n"
    )
    with pytest.raises(
        PySparkException, match="malformed time in conditions.START: 2023-02-29"
    ):
        load_clinical_export(spark, str(export), str(tmp_path / "loaded"))
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "loaded"))


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, any_file_size):
    table_dir = tmp_path / "medications.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text('patient,code\np1,"m\n1"\n')
    (table_dir / "b.csv").write_text("code,patient\nm2,p2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, str(tmp_path), "medications").collect()


def test_reads_gzipped_csv_with_bom_and_crlf(spark, tmp_path, any_file_size):
    content = '\ufeffPATIENT,DESCRIPTION\r\np1,"a\r\nb"\r\np2,c\r\n'
    (tmp_path / "medications.csv.gz").write_bytes(gzip.compress(content.encode()))
    medications = read_table(spark, str(tmp_path), "medications")
    assert to_sorted_tuples(medications.select("patient", "description")) == [
        ("p1", "a\r\nb"),
        ("p2", "c"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_preserves_random_values_from_python_csv_writer(
    spark, tmp_path, any_file_size, line_end
):
    rng = random.Random(0)
    rows = [
        tuple(
            "".join(rng.choices('ab,"\\\r\n \t#\0é', k=rng.randint(1, 5)))
            for _ in range(2)
        )
        for _ in range(5000)
    ]
    with open(tmp_path / "medications.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("patient", "code"), *rows, ()]
        )
    loaded_df = read_table(spark, str(tmp_path), "medications").select(
        "patient", "code"
    )
    assert to_sorted_tuples(loaded_df) == sorted(rows)


@pytest.mark.parametrize("single_line", ["false", "true"])
def test_quote_in_unquoted_field_does_not_drop_rows(
    spark, tmp_path, any_file_size, single_line
):
    rows = [("p1", "a"), ('p"2', "b"), *((f"p{n}", "c") for n in range(3, 1000))]
    rows[500] = ("p501", 'gauze 4" roll')
    lines = ["patient,description", *map(",".join, rows)]
    (tmp_path / "medications.csv").write_text("\n".join(lines))
    with settings(spark, {SINGLE_LINE_SETTING: single_line}):
        assert to_sorted_tuples(
            read_table(spark, str(tmp_path), "medications")
        ) == sorted(rows)


def test_single_line_mode_reads_large_file_in_multiple_partitions(
    spark, tmp_path, huge_files
):
    (tmp_path / "medications.csv").write_text("patient\n" + '"p,1"\n' * 5000)
    with settings(spark, {SINGLE_LINE_SETTING: "true"}):
        medications = read_table(spark, str(tmp_path), "medications").where(
            "patient = 'p,1'"
        )
    partition_counts = to_sorted_tuples(
        medications.groupBy(F.spark_partition_id()).count()
    )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 5000
    )


def test_multiline_field_spanning_input_splits_is_read_intact(
    spark, tmp_path, huge_files
):
    note = "looks,like a record\n\n" * 2000
    (tmp_path / "medications.csv").write_text(
        f'patient,description\np1,"{note}"\np2,short'
    )
    medications = read_table(spark, str(tmp_path), "medications")
    assert to_sorted_tuples(medications.select("patient", "description")) == [
        ("p1", note),
        ("p2", "short"),
    ]


def test_failed_publish_keeps_previous_version_and_rerun_replaces_it(spark, tmp_path):
    output_dir = str(tmp_path)
    publish({"a": spark.range(1), "dropped": spark.range(1)}, output_dir)
    failing_df = spark.range(1).select(
        F.raise_error("stopped midway").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="stopped midway"):
        publish({"a": spark.range(2), "b": failing_df}, output_dir)

    def get_row_counts():
        return {
            name: table.count()
            for name, table in read_published(spark, output_dir).items()
        }

    assert get_row_counts() == {"a": 1, "dropped": 1}
    publish({"a": spark.range(2), "b": spark.range(3)}, output_dir)
    assert get_row_counts() == {"a": 2, "b": 3}


def test_existing_files_are_never_overwritten(spark, export):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_tables({"patients": spark.range(1)}, str(export), "csv")
    assert (export / "patients.csv").read_text() == EXPORT_FILES["patients.csv"]
