"""Verify that sliced windows match a Python reference and distribute hot keys across slices."""

import random

import pytest
from pyspark.sql import functions as F

from bounceback.operators import scans
from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.skew import skew_aware_join
from bounceback.operators.trailing import with_trailing_counts, with_delay_markers
from bounceback.workspace import create_literal_table
from tests.support import settings, to_sorted_tuples

SCHEMA = "key string, position long, id int, value long"


def generate_random_rows(seed, count=400):
    """Generate rows with two hot keys, many tied positions and long runs of null values."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        key = rng.choice(["hot", "hot", 'quoted "\\ 😀', f"cold{rng.randrange(40)}"])
        position = rng.choice([7, rng.randrange(-30, 60)])
        value = None if position < 0 or rng.random() < 0.3 else rng.randrange(-9, 9)
        rows.append((key, position, row_id, value))
    return rows


def get_sorted_group(rows, row):
    return sorted(
        (other for other in rows if other[0] == row[0]), key=lambda other: other[1:3]
    )


def make_ordered_groups(spark, rows):
    return OrderedGroups.of(
        create_literal_table(spark, rows, SCHEMA), ["key"], ["position", "id"]
    )


def get_max_slice_size(groups):
    return (
        groups.sliced_rows.groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.fixture(params=["whole", "cut"])
def is_cut(request):
    if request.param == "cut":
        request.getfixturevalue("tiny_slices")
    return request.param == "cut"


@pytest.mark.parametrize("seed", range(2))
def test_scans_match_reference_implementation(spark, is_cut, seed):
    rows = generate_random_rows(seed)
    groups = make_ordered_groups(spark, rows)
    assert bool(groups.cuts) == is_cut
    scanned = groups.scan(
        number=scans.row_number(),
        so_far=scans.running_sum("value"),
        highest_before=scans.preceding_max("value"),
        total=scans.group_sum("value"),
        highest=scans.group_max("value"),
        after=scans.next_row("id", "value"),
        before=scans.previous_row("id", "value"),
    )

    def get_non_null_values(records):
        return [record[3] for record in records if record[3] is not None]

    def get_row_at(group, index):
        return (
            dict(zip(("id", "value"), group[index][2:]))
            if 0 <= index < len(group)
            else None
        )

    results = {result["id"]: result for result in scanned.rows.toArrow().to_pylist()}
    assert len(results) == len(rows)
    for row in rows:
        group = get_sorted_group(rows, row)
        index = group.index(row)
        assert results[row[2]] == {
            **dict(zip(("key", "position", "id", "value"), row)),
            "number": index + 1,
            "so_far": sum(get_non_null_values(group[: index + 1])),
            "highest_before": max(get_non_null_values(group[:index]), default=None),
            "total": (
                sum(get_non_null_values(group)) if get_non_null_values(group) else None
            ),
            "highest": max(get_non_null_values(group), default=None),
            "after": get_row_at(group, index + 1),
            "before": get_row_at(group, index - 1),
        }


@pytest.mark.parametrize("seed", range(2))
def test_trailing_counts_match_reference_implementation(spark, is_cut, seed):
    rows = generate_random_rows(seed)
    lookbacks = {"none": 0, "near": 1, "mid": 12, "far": 1000}
    counts_df = with_trailing_counts(make_ordered_groups(spark, rows), lookbacks).rows

    def count_trailing_rows(row, lookback):
        return sum(
            row[1] - lookback <= other[1] < row[1]
            for other in get_sorted_group(rows, row)
        )

    assert to_sorted_tuples(counts_df.select("id", "value", *lookbacks)) == [
        (
            *row[2:],
            *(count_trailing_rows(row, lookback) for lookback in lookbacks.values()),
        )
        for row in rows
    ]


def test_scan_after_filter_skips_empty_slices(spark, tiny_slices):
    rows = [("hot", i, i, 0) for i in range(300)]
    filtered_groups = make_ordered_groups(spark, rows).where(
        F.col("id").isin(3, 150, 299)
    )
    result = filtered_groups.scan(after=scans.next_row("id")).rows.select(
        "position", "after.id"
    )
    assert to_sorted_tuples(result) == [(3, 150), (150, 299), (299, None)]


def test_attach_does_not_drop_or_duplicate_rows(spark, is_cut):
    rows = generate_random_rows(seed=5)
    notes = {"hot": 1, "cold3": 2, "absent": 3}
    lookup_df = create_literal_table(spark, list(notes.items()), "key string, note int")
    joined_df = make_ordered_groups(spark, rows).attach(lookup_df).rows
    assert to_sorted_tuples(joined_df.select("id", "note")) == [
        (row[2], notes.get(row[0])) for row in rows
    ]


@pytest.mark.parametrize(
    "position", ["id", "0"], ids=["spread_out", "all_at_one_instant"]
)
def test_hot_key_is_split_into_balanced_slices(spark, position):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "if(id < 200000, -1, id div 5) AS key", f"{position} AS position", "id"
    )
    groups = OrderedGroups.of(df, ["key"], ["position", "id"])
    assert get_max_slice_size(groups) < row_count / 16
    assert (
        get_max_slice_size(with_delay_markers(groups, delays=[1, 100_000, 10**9]))
        < row_count / 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join_with_null_hot_key(
    spark, tiny_slices, how
):
    df = create_literal_table(
        spark, generate_random_rows(seed=2) + [(None, 0, 0, 0)] * 100, SCHEMA
    )
    lookup_df = create_literal_table(
        spark, [("hot", 1), ("cold3", 2), ("absent", 3)], "key string, note int"
    )
    assert to_sorted_tuples(
        skew_aware_join(df, lookup_df, "key", how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_skew_aware_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(600_000, numPartitions=8).selectExpr("if(id % 3 = 0, 0, id) AS id")
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        joined_df = skew_aware_join(df, spark.range(600_000), "id")
        partition_sizes = [
            count
            for _, count in to_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 600_000 / 8


def test_duplicate_hot_key_rows_are_aggregated_before_windowing(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id) AS key", "0 AS at", "1 AS n"
    )
    groups = OrderedGroups.of(df, ["key"], ["at"], merge_ties={"n": F.sum})
    assert get_max_slice_size(groups) == 1
    totals_df = groups.scan(total=scans.group_sum("n")).rows
    assert totals_df.agg(F.max("total"), F.sum("total")).first() == (100_000, 300_000)
