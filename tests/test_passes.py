"""Test how many passes logistic regression and cross-validation make over their input."""

from functools import partial

import pytest

from bounceback.models.logistic import fit_logistic
from bounceback.models.validation import cross_validate
from bounceback.workspace import materialize
from tests.support import count_rows_read

ROW_COUNT = 5000
logistic = partial(fit_logistic, features=["signal"])


@pytest.fixture(scope="module")
def rows(spark):
    label_expr = "int(pmod(hash(id), 100) < id % 50) AS readmitted_30"
    return materialize(
        spark.range(ROW_COUNT).selectExpr("id", "id % 50 AS signal", label_expr)
    )


def test_logistic_fit_scans_input_at_most_twice(spark, rows):
    assert count_rows_read(spark, partial(logistic, rows)) < 2.1 * ROW_COUNT


def test_cross_validation_does_not_recompute_fold_assignments(rows):
    plans = []

    def capture_plan_and_fit(train):
        plans.append(train._jdf.queryExecution().optimizedPlan().toString())
        return logistic(train)

    assert (
        cross_validate(rows, {"logistic": capture_plan_and_fit}, folds=2).count()
        == len(plans)
        == 2
    )
    assert not any("xxhash64" in plan for plan in plans)
