"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from bounceback.llm.components import connected_components
from bounceback.llm.pigeonring import find_near_duplicate_edges
from bounceback.llm.queries import simhash_groups
from bounceback.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    make_dataframe,
    generate_text,
    read_stored_texts,
    sort_rows,
    split_words,
)


def reference_simhash(text):
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the reachability matrix, linking fingerprints within the given Hamming distance."""
    values = np.array([int(value) % 2**64 for value in fingerprints], np.uint64)
    reachable = np.bitwise_count(values[:, None] ^ values) <= max_distance
    for _ in range(len(values).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    return reachable


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
def test_simhash_groups_match_brute_force(spark, request, folder):
    rows = read_stored_texts(request.getfixturevalue(folder))
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected = []
    for (doc_id, _), fingerprint, reachable in zip(
        rows, fingerprints, reference_connected_components(fingerprints, 3)
    ):
        member_ids = [
            other_id
            for (other_id, _), is_reachable in zip(rows, reachable)
            if is_reachable and other_id is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert sort_rows(
        simhash_groups(spark, request.getfixturevalue(folder))
    ) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 1024), (3, 16), (5, 128)])
def test_chain_filtering_and_bucket_splitting_preserve_components(
    spark, monkeypatch, distance, max_bucket
):
    monkeypatch.setattr("bounceback.llm.pigeonring._MAX_BROADCAST_BUCKETS", 15)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(distance - 1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(df, distance, max_bucket)
        ).collect()
    )
    expected = dict(
        zip(
            fingerprints,
            (
                fingerprints[reachable].min()
                for reachable in reference_connected_components(fingerprints, distance)
            ),
        )
    )
    assert 50 < len(set(expected.values())) < 400
    assert roots == {value: root for value, root in expected.items() if value != root}


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(1000), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert dict(components.collect()) == dict.fromkeys(sorted(nodes)[1:], min(nodes))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text("original", 3000)
    rows = [
        (7, original),
        (5, original + " Edited."),
        (None, original.upper()),
        *[(8, generate_text("repeated"))] * 3,
        (9, generate_text("one")),
        (9, generate_text("other")),
        (None, generate_text("nameless")),
        (11, ""),
        (10, None),
    ]
    docs = make_dataframe(spark, rows)
    expected = make_dataframe(spark, [rows[i] for i in (1, 3, 6, 7, 8, 10)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sort_rows(
        deduplicated
    ) == sort_rows(expected)
