"""Test helpers: input builders, result assertions and brute-force numerical references."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from bounceback.sources import files
from bounceback.sources.schemas import TABLES


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_rows_read(spark, action):
    """Count the rows read from files during ``action``, using Spark's stage metrics."""
    scala_context = spark.sparkContext._jsc.sc()
    status_store = scala_context.statusStore()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage():
        spark.range(1).collect()
        scala_context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    first_stage = run_marker_stage() + 1
    action()
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in range(first_stage, run_marker_stage())
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop_before_commit(table, batch):
    """Simulate a crash after writing ``batch`` to directory ``table``, before its commit."""
    return _crash_at_commit(table, batch, committed=False)


def stop_after_commit(table, batch):
    """Simulate a crash right after ``batch`` is committed to ``table``, before any later step."""
    return _crash_at_commit(table, batch, committed=True)


def _crash_at_commit(table, batch, committed):
    original_write_text = files.write_text

    def write_text_with_crash(spark, path, text):
        should_crash = f"/{table}/" in path and f"/_committed/{batch:010d}" in path
        if committed or not should_crash:
            original_write_text(spark, path, text)
        if should_crash:
            raise SimulatedCrash(f"stopped at batch {batch} of {table}")

    return mock.patch.object(files, "write_text", write_text_with_crash)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name].schema))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def write_hospital_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def run_sql(data_dir, query, extra_tables=()):
    with duckdb.connect() as conn:
        for name in (*TABLES, *extra_tables):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(query).to_arrow_table()


def to_sorted_tuples(table):
    """Return DataFrame or Arrow table rows as tuples, sorted by non-float columns first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-11)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def pairwise_roc_auc(labels, scores):
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def fit_newton_logistic(x, y, weights=1.0, penalty=0.0):
    """Return the intercept and coefficients that minimize the weighted, L2-penalized log loss."""
    design = np.column_stack([np.ones(len(y)), x])
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ beta)
        gradient = design.T @ (weights * (probs - y)) + ridge @ beta
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + ridge
        beta -= np.linalg.solve(hessian, gradient)
    return beta


def fit_balanced_logistic(train_pdf, features, c=1.0):
    """Fit the study's logistic model exactly on a pandas DataFrame and return a scoring function."""
    features, labels = list(features), train_pdf["readmitted_30"].to_numpy()
    means = train_pdf[features].mean()
    scales = train_pdf[features].std(ddof=0).where(train_pdf[features].nunique() > 1, 1)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    beta = fit_newton_logistic(
        (train_pdf[features] - means) / scales, labels, weights, 1 / c
    )
    return lambda pdf: sigmoid(beta[0] + ((pdf[features] - means) / scales) @ beta[1:])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))
