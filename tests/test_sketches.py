"""Verify that approximate distinct counts and percentiles stay within their error bounds."""

import pandas as pd
import pytest

from bounceback.operators.profiling import estimate_patients
from bounceback.plans import cohort_sql, exports
from tests.support import run_sql, to_sorted_tuples

EXACT_PATIENT_COUNTS_SQL = """
SELECT encounterclass, period, count(*), count(DISTINCT patient)
FROM (SELECT *, unnest([year(start_time)::TEXT, 'all']) AS period FROM encounters)
WHERE encounterclass IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_patient_estimates_are_within_tolerance(spark, data_dir):
    estimates = to_sorted_tuples(exports.approx_distinct_patients(spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1))
        for row in to_sorted_tuples(run_sql(data_dir, EXACT_PATIENT_COUNTS_SQL))
    ]


def test_large_sketch_deduplicates_patients_across_years(spark):
    encounters = spark.range(600_000).selectExpr(
        "string(id div 2) AS patient",
        "'home' AS encounterclass",
        "make_timestamp_ntz(2020 + int(id & 1), 1, 1, 0, 0, 0) AS start_time",
    )
    estimates = [
        row.patient_estimate for row in estimate_patients(encounters).collect()
    ]
    assert estimates == pytest.approx([300_000] * 3, rel=0.03)


def test_percentile_estimates_are_within_rank_tolerance(spark, data_dir):
    admissions = run_sql(data_dir, cohort_sql.INDEX_ADMISSIONS).to_pandas()
    durations = {
        "stay_hours": admissions["stop_time"] - admissions["start_time"],
        "gap_hours": admissions["next_admission"] - admissions["stop_time"],
    }
    estimates = exports.approx_stay_and_gap_quantiles(spark, data_dir).collect()
    assert len(estimates) == 2 * 2 * 5
    for row in estimates:
        class_durations = durations[row.measure][
            admissions["encounterclass"] == row.encounterclass
        ]
        hours = class_durations.dropna() / pd.Timedelta(hours=1)
        rank = len(hours) * row.pct / 100
        tolerance = len(hours) / 1000 + 1
        assert row.value_count == len(hours)
        assert (hours < row.estimate).sum() <= rank + tolerance
        assert (hours <= row.estimate).sum() >= rank - tolerance
