"""Test that label propagation always balances shards and keeps the edge cut low where possible."""

import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from bounceback.llm.frames import add_row_numbers
from bounceback.llm.queries import balanced_shards
from bounceback.llm.sharding import shard_documents
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    plan_of,
    sort_rows,
    write_corpus,
)
from tests.support import settings


def assert_balanced(assignments, n_shards):
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    sizes = [len(shard_slots) for shard_slots in slots]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def test_assigns_all_edge_case_rows_and_colocates_duplicates(spark, tmp_path):
    rows = [
        (n, f"text {n % 30 if n < 90 else n}") for n in range(800)
    ] + make_edge_case_rows()
    result = balanced_shards(spark, write_corpus(tmp_path, rows))
    assignments = result.collect()

    assert_balanced(assignments, 40)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(raw) + 16, zlib.crc32(raw), "rows") for doc_id, raw in encoded_rows
    ]
    assert sort_rows(row[:4] for row in assignments) == sort_rows(expected)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {raw for _, raw in encoded_rows}
    )
    assert {row.grown_shard for row in assignments} == {None}
    assert "Python" not in plan_of(result)


def test_oversized_group_split_is_independent_of_partitioning(spark):
    rows = [
        (n, "hot" if n < 100 else f"pair {n // 2}" if n < 140 else str(n))
        for n in range(301)
    ]
    assignments = shard_documents(make_dataframe(spark, rows), 6).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_assignments = shard_documents(
            make_dataframe(spark, rows[::-1]).repartition(7), 6
        ).collect()

    assert_balanced(assignments, 6)
    assert sort_rows(assignments) == sort_rows(repartitioned_assignments)
    shards_by_text = defaultdict(list)
    for row in assignments:
        shards_by_text[dict(rows)[row.doc_id]].append(row.shard)
    hot_key_shards = shards_by_text.pop("hot")
    assert max(map(hot_key_shards.count, hot_key_shards)) >= 35
    assert all(len(set(shards)) == 1 for shards in shards_by_text.values())


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    pairs = [
        pair for n in range(0, 240, 4) for pair in combinations(range(n, n + 4), 2)
    ]
    degenerate_edges = [(1, 1), (None, 2), (3, 99_999), pairs[0]]
    edges = spark.createDataFrame(pairs + degenerate_edges, "src long, dst long")
    assignments = shard_documents(
        make_dataframe(spark, [(n, str(n)) for n in range(240)]), 3, edges
    ).collect()

    assert_balanced(assignments, 3)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    expected_random_cut = len(pairs) * 2 / 3
    assert (
        sum(shard_by_id[src] != shard_by_id[dst] for src, dst in pairs)
        < expected_random_cut / 3
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    rows = [
        (None if n % 5 == 0 else "hot" if n % 5 < 4 else "cold", -n) for n in range(200)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame(rows, "kind string, value long")
        actual = add_row_numbers(df, "place", ["value"], within=["kind"])
    expected = [
        (*row, sum(kind == row[0] and n < row[1] for kind, n in rows)) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert balanced_shards(spark, empty_corpus).collect() == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(make_dataframe(spark, []), 0)
