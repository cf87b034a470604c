"""Tests for train/test splits, cross-validation folds and feature scaling."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bounceback.operators import splitting
from bounceback.operators.features import FEATURES
from bounceback.operators.scaling import Scaler
from bounceback.plans import preparation, preparation_sql
from bounceback.workspace import create_literal_table
from tests.support import run_sql, to_pandas, to_sorted_tuples


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).select(
        F.col("id").cast("string"),
        (F.col("id") >= negatives).cast("int").alias("readmitted_30"),
    )


@settings(deadline=None, database=None)
@given(st.integers(2, 10**12), st.integers(2, 10**12))
def test_allocated_counts_sum_to_test_size_and_preserve_class_proportions(
    negatives, positives
):
    total = negatives + positives
    test_counts = splitting.allocate_test_counts({0: negatives, 1: positives}, 0.2)
    test_size = -(-total // 5)
    assert sum(test_counts.values()) == test_size
    assert 2 * abs(test_counts[1] * total - positives * test_size) <= total


def test_allocation_breaks_remainder_ties_by_lower_label():
    assert splitting.allocate_test_counts({1: 6, 0: 6}, 0.2) == {0: 2, 1: 1}


def test_split_sizes_and_class_weights(spark):
    summary = splitting.summarize_splits(
        splitting.stratified_split(make_labelled_df(spark, 80, 20))
    )
    assert to_sorted_tuples(summary) == [
        ("test", 0, 16, 20, 0.8, None),
        ("test", 1, 4, 20, 0.2, None),
        ("train", 0, 64, 80, 0.8, 0.625),
        ("train", 1, 16, 80, 0.2, 2.5),
    ]


def test_large_split_is_exact_and_independent_of_key_order(spark):
    test_df = splitting.stratified_split(
        make_labelled_df(spark, 300_003, 100_000)
    ).where("split = 'test'")
    assert to_sorted_tuples(test_df.groupBy("readmitted_30").count()) == [
        (0, 60_001),
        (1, 20_000),
    ]
    assert test_df.agg(F.avg(F.col("id").cast("long"))).first()[0] == pytest.approx(
        200_000, rel=0.01
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    df = make_labelled_df(spark, 150, 50)
    baseline = to_sorted_tuples(splitting.stratified_split(df))
    assert (
        to_sorted_tuples(
            splitting.stratified_split(df.repartition(3).sort(F.desc("id")))
        )
        == baseline
    )
    assert to_sorted_tuples(splitting.stratified_split(df, seed=1)) != baseline


def test_rare_class_with_no_test_allocation_stays_in_training_set(spark):
    test_df = splitting.stratified_split(make_labelled_df(spark, 98, 2)).where(
        "split = 'test'"
    )
    assert to_sorted_tuples(test_df.groupBy("readmitted_30").count()) == [(0, 20)]


def test_split_rejects_class_with_single_row(spark):
    with pytest.raises(ValueError, match="single row"):
        splitting.stratified_split(make_labelled_df(spark, 10, 1))


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = splitting.assign_stratified_folds(make_labelled_df(spark, 52, 3))
    counts = folds_df.groupBy("fold").agg(F.count("*"), F.sum("readmitted_30"))
    assert to_sorted_tuples(counts) == [
        (0, 12, 1),
        (1, 12, 1),
        (2, 11, 1),
        (3, 10, 0),
        (4, 10, 0),
    ]


def test_grouped_split_assigns_each_patient_to_one_split(spark):
    df = spark.range(900).selectExpr(
        "id", "string(if(id < 300, -1, id div 12)) AS patient"
    )
    patient_splits = splitting.grouped_split(df).select("patient", "split").distinct()
    assert to_sorted_tuples(patient_splits.groupBy("split").count()) == [
        ("test", 11),
        ("train", 40),
    ]


def test_scaler_uses_population_stddev_and_only_centers_constant_columns(spark):
    schema = "varied int, constant double"
    train_df = create_literal_table(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], schema)
    scaler = Scaler.fit(train_df, ["varied", "constant"])
    assert [row[1] for row in to_sorted_tuples(scaler.transform(train_df))] == [
        0.0,
        0.0,
        0.0,
    ]
    (unseen_row,) = to_sorted_tuples(
        scaler.transform(create_literal_table(spark, [(4, 2.1)], schema))
    )
    assert unseen_row == pytest.approx((math.sqrt(6), 2.0))


def test_standardized_sets_match_split_and_use_training_statistics(spark, messy_dir):
    scaled = to_pandas(
        preparation.standardized_train_test_sets(spark, messy_dir)
    ).set_index("id")
    split = to_pandas(preparation.stratified_split(spark, messy_dir)).set_index("id")[
        "split"
    ]
    assert scaled["split"].to_dict() == split.to_dict()

    modeling_df = (
        run_sql(messy_dir, preparation_sql.MODELING_TABLE).to_pandas().set_index("id")
    )
    unscaled = modeling_df.loc[scaled.index, list(FEATURES)]
    train_df = unscaled[scaled["split"] == "train"]
    expected = (unscaled - train_df.mean()) / train_df.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(scaled[list(FEATURES)], expected, atol=1e-9)
