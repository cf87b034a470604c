"""Tests for the study definitions, using a small synthetic dataset with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from bounceback.operators.cohort import index_admissions
from bounceback.operators.encoding import label_encode
from bounceback.plans import cohort, features, preparation, rates
from bounceback.sources.tables import read_table
from bounceback.workspace import create_literal_table
from tests.samples import at, make_visit
from tests.support import to_sorted_tuples, write_hospital_tables

PATIENTS = [
    ("p1", "1950-03-01", "F", "white", "nonhispanic"),
    ("p2", "1980-02-29", "M", "black", "hispanic"),
    ("p3", "2000-01-01", "F", "asian", "nonhispanic"),
    ("p4", "1990-06-15", "M", "white", "nonhispanic"),
]
VISITS = [
    make_visit("e01", "p1", "2020-01-01T08:00", "2020-01-03T07:00"),
    make_visit("e02", "p1", "2020-01-04T06:00", "2020-01-04T10:00", "emergency"),
    make_visit("e03", "p1", "2020-01-05T10:00", "2020-01-05T11:00"),
    make_visit("e04", "p1", "2020-01-20T09:00", "2020-01-20T09:30", "wellness"),
    make_visit("e05", "p1", "2020-02-05T10:59:59", "2020-02-06T12:00"),
    make_visit("e06", "p1", "2020-03-08T12:00", "2020-03-08T13:00", "emergency"),
    make_visit("e07", "p2", "2020-01-01T00:00", "2020-01-31T01:00"),
    make_visit("e08", "p2", "2020-01-31T00:00", None, "emergency"),
    make_visit("e09", "p2", "2020-12-31T00:00:01", "2021-01-02T00:00:01"),
    make_visit("e10", "p2", "2021-01-10T00:00", "2021-01-11T00:00"),
    make_visit("e11", "p3", "2020-05-01T00:00", "2020-05-02T00:00"),
    make_visit("e12", "p4", "2020-06-01T09:00", "2020-06-01T10:00", "emergency"),
    make_visit("e13", "p4", "2020-06-01T09:00", "2020-06-04T09:00"),
    make_visit("e14", "p4", "2020-10-01T09:00", "2020-10-02T09:00"),
    make_visit("e15", "p4", "2020-10-10T09:00", "2020-10-10T10:00", "emergency"),
    make_visit("e16", "p4", "2020-10-20T09:00", "2020-10-21T09:00", "Inpatient"),
    make_visit("e17", "p5", "2020-07-01T00:00", "2020-07-02T00:00"),
    make_visit("e18", "p5", "2020-07-10T00:00", "2020-07-11T00:00"),
]
CONDITIONS = [
    ("p1", "2019-01-01", None),
    ("p1", "2019-05-01", "Prediabetes"),
    ("p1", "2020-01-04", "Chronic congestive HEART FAILURE"),
    ("p1", "2020-02-01", "Diabetes mellitus type 2"),
    ("p1", "2021-01-01", "Stroke"),
    ("p2", "2020-01-31", "Disorder of kidney due to diabetes"),
    ("p2", None, "Hypertension"),
]


@pytest.fixture(scope="module")
def hospital(tmp_path_factory):
    return write_hospital_tables(
        tmp_path_factory.mktemp("hospital"),
        patients=[
            {
                "id": patient_id,
                "birthdate": at(birthdate),
                "gender": gender,
                "race": race,
                "ethnicity": ethnicity,
            }
            for patient_id, birthdate, gender, race, ethnicity in PATIENTS
        ],
        encounters=VISITS[::-1],
        conditions=[
            {"patient": patient_id, "start_time": at(onset), "description": description}
            for patient_id, onset, description in CONDITIONS
        ],
        medications=[{"patient": "p1"}] * 5 + [{"patient": "p2"}] * 4,
        procedure_records=[
            {"encounter": encounter_id}
            for encounter_id in ("e01", "e01", "e04", "e13", None)
        ],
    )


def test_readmission_requires_gap_of_at_least_24_hours_and_under_31_days(
    spark, hospital
):
    labels_df = cohort.label_readmissions(spark, hospital)
    assert to_sorted_tuples(
        labels_df.select("id", "days_to_next", "readmitted_30")
    ) == [
        ("e01", 0, 0),
        ("e02", 1, 1),
        ("e03", 30, 1),
        ("e05", 31, 0),
        ("e07", -1, 0),
        ("e08", None, 0),
        ("e09", 7, 1),
        ("e12", -1, 0),
        ("e13", 119, 0),
        ("e14", 8, 1),
        ("e17", 8, 1),
    ]
    assert to_sorted_tuples(rates.readmission_rate(spark, hospital)) == [
        (16, 11, 5, 5 / 11)
    ]


def test_readmission_window_is_configurable(spark, hospital):
    readmitted_df = cohort.label_readmissions(spark, hospital, window=7).where(
        "readmitted_30 = 1"
    )
    assert to_sorted_tuples(readmitted_df.select("id")) == [("e02",), ("e09",)]


def test_numeric_keys_behave_like_string_keys(spark, hospital, tiny_slices):
    numeric_key_df = read_table(spark, hospital, "encounters").withColumns(
        {key: F.substring(key, 2, 2).cast("long") for key in ("id", "patient")}
    )
    readmitted_df = index_admissions(numeric_key_df).where("readmitted_30 = 1")
    assert to_sorted_tuples(readmitted_df.select("id")) == [
        (2,),
        (3,),
        (9,),
        (14,),
        (17,),
    ]


def test_numeric_features(spark, hospital):
    features_df = features.admission_features(spark, hospital)
    assert to_sorted_tuples(
        features_df.drop("gender", "race", "ethnicity", "readmitted_30")
    ) == [
        ("e01", 25508 / 365.25, 1, 0, 0, 0, 0, 1, 5, 5, 1, 2, 2, 1, 0),
        ("e02", 25511 / 365.25, 0, 1, 1, 1, 1, 2, 5, 5, 1, 0, 5, 1, 1),
        ("e03", 25512 / 365.25, 0, 2, 2, 2, 2, 2, 5, 5, 1, 0, 6, 1, 1),
        ("e05", 25543 / 365.25, 1, 0, 3, 3, 3, 2, 5, 5, 1, 0, 2, 2, 0),
        ("e07", 14551 / 365.25, 30, 0, 0, 0, 0, 0, 2, 4, 0, 0, 2, 1, 0),
        ("e08", 14581 / 365.25, 0, 1, 1, 1, 1, 2, 2, 4, 0, 0, 4, 1, 0),
        ("e09", 14916 / 365.25, 2, 0, 0, 0, 1, 2, 2, 4, 0, 0, 3, 12, 0),
        ("e12", 10944 / 365.25, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 6, 0),
        ("e13", 10944 / 365.25, 3, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 6, 0),
        ("e14", 11066 / 365.25, 1, 0, 0, 2, 2, 0, 0, 0, 0, 0, 3, 10, 0),
        ("e17", 0.0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 7, 0),
    ]


def test_category_codes_are_alphabetical_and_cover_only_index_admissions(
    spark, hospital
):
    race_codes = (
        preparation.category_codes(spark, hospital)
        .where("feature = 'race'")
        .drop("feature")
    )
    assert to_sorted_tuples(race_codes) == [
        ("0", 0, 1),
        ("black", 1, 3),
        ("white", 2, 7),
    ]


def test_unseen_category_is_encoded_as_max_code_plus_one(spark, hospital):
    schema = "gender string, race string, ethnicity string"
    unseen_df = create_literal_table(spark, [("M", "asian", "Hispanic")], schema)
    codes = preparation.category_codes(spark, hospital)
    assert to_sorted_tuples(label_encode(unseen_df, codes)) == [(2, 3, 3)]


def test_stays_merge_across_overlaps_and_same_day_returns(spark, hospital):
    merged_stays = cohort.merged_hospital_stays(spark, hospital).where("admissions > 1")
    assert to_sorted_tuples(
        merged_stays.select("first_id", "stay_end", "admissions", "days_to_next")
    ) == [
        ("e01", at("2020-01-04T10:00"), 2, 1),
        ("e07", at("2020-01-31T01:00"), 2, 334),
        ("e12", at("2020-06-04T09:00"), 2, 119),
    ]


def test_readmission_chain_can_end_at_patients_last_admission(spark, hospital):
    chains = cohort.readmission_chains(spark, hospital).select(
        "first_id", "last_id", "admissions"
    )
    assert to_sorted_tuples(chains) == [
        ("e02", "e05", 3),
        ("e09", "e10", 2),
        ("e14", "e15", 2),
        ("e17", "e18", 2),
    ]
