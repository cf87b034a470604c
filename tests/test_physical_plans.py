"""Test the physical plan properties that jobs need to run at scale."""

import re
from unittest import mock

import pytest

from bounceback.operators import skew
from bounceback.plans import cohort, evaluation, features
from bounceback.sources.reports import write_tables
from tests.support import count_rows_read, settings


@pytest.fixture
def plan_of(spark, medium_dir, tiny_slices, capsys):
    """Return a function that captures a job's physical plan.

    Hot keys are sliced and automatic broadcast joins are disabled to simulate a large input.
    """

    def explain(job):
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with settings(
            spark, {**no_broadcast_conf, "spark.sql.maxMetadataStringLength": "10000"}
        ):
            job(spark, medium_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        cohort.label_readmissions,
        cohort.merged_hospital_stays,
        cohort.readmission_chains,
        features.admission_features,
        features.point_in_time_totals,
        features.latest_observations_at_discharge,
        evaluation.roc_curve_points,
    ],
)
def test_plan_uses_sliced_windows_and_avoids_unscalable_operators(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython|from_json", plan
    )
    windows = re.findall(r"- Window .*", plan)
    assert windows and all("_slice" in window for window in windows)


def test_labelling_pushes_down_filter_prunes_columns_and_shuffles_once(plan_of):
    with mock.patch.object(
        skew, "materialize_apart", wraps=skew.materialize_apart
    ) as materialize_spy:
        main_branch = plan_of(cohort.label_readmissions).split("BroadcastExchange")[0]
    assert main_branch.count("Exchange hashpartitioning") == 1

    scan_plan = plan_of(lambda *_: materialize_spy.call_args.args[0].select("*"))
    assert "In(encounterclass, [emergency,inpatient])" in scan_plan
    assert not re.search("Exchange|description|organization", scan_plan)


@pytest.mark.parametrize(
    "job",
    [
        cohort.label_readmissions,
        cohort.merged_hospital_stays,
        cohort.readmission_chains,
        features.prior_admission_counts,
    ],
)
def test_encounters_are_scanned_twice_despite_patient_skew(
    spark, tmp_path, tiny_slices, job
):
    row_count = 200_000
    encounters = spark.range(row_count, numPartitions=2).selectExpr(
        "string(id) AS id",
        "if(id % 3 = 0, 'hot', string(id div 2000)) AS patient",
        "if(id % 500 = 0, 'inpatient', 'home') AS encounterclass",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id)) AS start_time",
        "start_time AS stop_time",
    )
    write_tables({"encounters": encounters}, str(tmp_path))
    scan_count = (
        count_rows_read(spark, lambda: job(spark, str(tmp_path)).collect()) / row_count
    )
    assert scan_count == pytest.approx(2, abs=0.02)


def test_patient_joins_reuse_timeline_partitioning(plan_of):
    plan_above_scan = plan_of(features.admission_features).split("FileScan")[0]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan)
    assert shuffle_keys == ["id", "patient"]


def test_worklist_applies_window_group_limit_before_each_shuffle(plan_of):
    plan = plan_of(evaluation.outreach_worklist)
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
