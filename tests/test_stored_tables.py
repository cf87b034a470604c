"""Tests for incrementally updated append-only and keyed tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from bounceback.sources.stored import AppendTable, KeyedTable
from bounceback.workspace import create_literal_table
from tests.support import (
    SimulatedCrash,
    count_rows_read,
    stop_before_commit,
    to_sorted_tuples,
)

SCHEMA = "key int, value string"


@pytest.mark.parametrize("lookup_key", [None, "key"])
def test_keyed_table_matches_dict_across_upserts_and_deletes(
    spark, tmp_path, lookup_key
):
    schema = StructType.fromDDL(SCHEMA)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], lookup_key, merge_every=2)
    rng, expected, snapshots = random.Random(0), {}, []
    for batch_id in range(6):
        snapshots.append(sorted(expected.items()))
        keys = rng.sample(range(10), 6)
        upserts = [(key, rng.choice([None, f"v{batch_id}"])) for key in keys[:4]]
        deletes = create_literal_table(spark, [(key,) for key in keys[4:]], "key int")
        table.merge(batch_id, create_literal_table(spark, upserts, SCHEMA), deletes)
        expected = {
            k: v for k, v in {**expected, **dict(upserts)}.items() if k not in keys[4:]
        }
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert [
        to_sorted_tuples(table.read(before=batch_id)) for batch_id in range(6)
    ] == snapshots


def test_append_is_idempotent_across_batch_retries(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "log"), StructType.fromDDL(SCHEMA))
    batch_df = create_literal_table(spark, [(1, "a")], SCHEMA)
    with stop_before_commit("log", batch=0), pytest.raises(SimulatedCrash):
        table.append(0, batch_df)
    assert to_sorted_tuples(table.read()) == []
    table.append(0, batch_df)
    table.append(0, batch_df)
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_compaction_limits_number_of_directories_read(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), lookup_key="key"
    )
    for batch_id in range(50):
        table.append(batch_id, create_literal_table(spark, [(batch_id, "v")], SCHEMA))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 6 + 2
    assert to_sorted_tuples(table.read()) == [(batch_id, "v") for batch_id in range(50)]
    assert to_sorted_tuples(table.read(before=21)) == [
        (batch_id, "v") for batch_id in range(21)
    ]


@pytest.mark.parametrize(
    "wanted", [1, 250_000], ids=["few_keys", "too_many_to_broadcast"]
)
def test_lookup_returns_latest_rows_and_skips_unrelated_pages(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], "key")
    keys_df = spark.range(50_000, numPartitions=1).selectExpr("int(id) AS key")
    for batch_id in range(3):
        table.merge(
            batch_id,
            keys_df.where(f"key >= {batch_id}").selectExpr(
                "key", f"'v{batch_id}' AS value"
            ),
        )

    matched_df = table.find(spark.range(1, 1 + wanted).selectExpr("int(id) AS key"))
    assert wanted > 1 or count_rows_read(spark, matched_df.count) <= 10_000
    assert (
        to_sorted_tuples(matched_df)
        == [(key, f"v{min(key, 2)}") for key in range(1, 50_000)][:wanted]
    )


@pytest.mark.parametrize(("keys", "by_ranges"), [(20, True), (20_000, False)])
def test_hash_range_filter_is_applied_only_if_it_can_skip_pages(
    spark, tmp_path, keys, by_ranges
):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "key")
    table.append(
        0, spark.range(30_000).selectExpr("int(id) AS key", "string(id) AS value")
    )
    matched_df = table.find(spark.range(keys).selectExpr("int(id) AS key"))
    assert (
        "Filter" in matched_df._jdf.queryExecution().analyzed().toString()
    ) == by_ranges
    assert to_sorted_tuples(matched_df) == [(key, str(key)) for key in range(keys)]
