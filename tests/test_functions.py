"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bounceback.functions import clinical, integers, text, times
from bounceback.workspace import create_literal_table
from tests.samples import at


def evaluate(spark, function, types, rows):
    schema = ", ".join(f"c{index} {data_type}" for index, data_type in enumerate(types))
    df = create_literal_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, types, expected):
    assert dict(zip(expected, evaluate(spark, function, types, expected))) == expected


def test_whole_days_are_floored_and_ignore_daylight_saving(spark):
    expected = {
        (at("2020-01-03T07:00"), at("2020-01-04T06:00")): 0,
        (at("2020-01-01T08:00"), at("2020-01-03T07:00")): 1,
        (at("2020-01-31T01:00"), at("2020-01-31T00:00")): -1,
        (at("2020-01-31T00:00"), at("2020-01-30T00:00")): -1,
        (at("2020-01-31T00:00:00.000001"), at("2020-01-30T00:00")): -2,
        (at("2020-03-07T12:00"), at("2020-03-08T12:00")): 1,
        (at("2020-10-31T12:00"), at("2020-11-01T11:30")): 0,
        (None, at("2020-01-01")): None,
    }
    assert_maps(spark, times.whole_days, ["timestamp_ntz"] * 2, expected)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20, max_size=60))
def test_elapsed_time_matches_python_across_full_datetime_range(spark, pairs):
    def elapsed_days_and_micros(start, end):
        return F.array(times.whole_days(start, end), times.elapsed_micros(start, end))

    durations = [end - start for start, end in pairs]
    assert evaluate(spark, elapsed_days_and_micros, ["timestamp_ntz"] * 2, pairs) == [
        [duration.days, duration // timedelta(microseconds=1)] for duration in durations
    ]


def test_parse_naive_timestamp_preserves_local_time_and_nulls_malformed_input(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00-05:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 23:59:59Z": datetime(2024, 3, 10, 23, 59, 59),
        "2024-03-10T02:30:00.25+05:30": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "1582-10-10T00:00:00.000001": datetime(1582, 10, 10, 0, 0, 0, 1),
    }
    # Synthetic test inputs.
    malformed = [
        "2023-02-29",
        "0000-01-01",
        "2024-13-01",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T10:00",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01T10:00:00+0500",
        " 2024-01-01",
        "2024-01-01\n",
        "２０２４-01-01",
        None,
    ]
    expected = {**valid, **dict.fromkeys(malformed)}
    assert_maps(spark, times.parse_naive_timestamp, ["string"], expected)


def test_shift_days_and_month_start_are_timezone_naive(spark):
    types = ["timestamp_ntz"]
    shifted = {at("2020-04-07T02:30"): at("2020-03-08T02:30")}
    assert_maps(
        spark, lambda timestamp: times.shift_days(timestamp, -30), types, shifted
    )
    assert_maps(
        spark, times.month_start, types, {at("2020-02-29T23:59"): date(2020, 2, 1)}
    )


def test_null_if_missing_requires_exact_null_marker(spark):
    unchanged = {value: value for value in (" NA", "na", "NONE", "0", " ")}
    expected = {**dict.fromkeys(text.NULL_MARKERS), **unchanged}
    assert_maps(spark, text.null_if_missing, ["string"], expected)


def test_contains_keyword_matches_substrings_case_insensitively(spark):
    expected = {
        "Prediabetes": True,
        "DIABETES": True,
        "Diabètes": False,
        "": False,
        None: False,
    }
    assert_maps(
        spark,
        lambda column: text.contains_keyword(column, "diabetes"),
        ["string"],
        expected,
    )


def test_contains_keyword_matches_at_end_of_long_text(spark):
    note = "word " * 200_000 + "Stroke"
    matches = evaluate(
        spark,
        lambda column: text.contains_keyword(column, "stroke"),
        ["string"],
        [note],
    )
    assert matches == [True]


def test_plain_decimal_returns_null_for_other_formats(spark):
    invalid = dict.fromkeys(
        ("<5", "7,2", " 98.0", "1e3", "5.", ".5", "+1", "12\n", "NaN", None)
    )
    assert_maps(
        spark, text.plain_decimal, ["string"], {"-7.25": -7.25, "007": 7.0, **invalid}
    )


def test_clinical_flags_at_boundary_values(spark):
    assert_maps(
        spark, clinical.readmission_flag, ["int"], {0: 0, 1: 1, 30: 1, 31: 0, None: 0}
    )
    assert_maps(spark, clinical.polypharmacy_flag, ["long"], {4: 0, 5: 1, None: None})
    assert_maps(spark, clinical.threshold_predict, ["double"], {0.4999: 0, 0.5: 1})
    weekend = {
        at("2020-01-03T23:59"): 0,
        at("2020-01-04"): 1,
        at("2020-01-05T23:59"): 1,
        None: 0,
    }
    assert_maps(spark, clinical.weekend_flag, ["timestamp_ntz"], weekend)


def test_integer_division_is_exact_beyond_double_precision(spark):
    large_int = 2**60 + 1
    assert_maps(
        spark, integers.floor_div, ["long"] * 2, {(large_int, 1): large_int, (7, 2): 3}
    )
    assert_maps(
        spark, integers.ceil_div, ["long"] * 2, {(large_int, 2): 2**59 + 1, (0, 3): 0}
    )
