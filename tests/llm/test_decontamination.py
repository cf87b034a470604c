"""Test greedy string tiling and the leak search against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import decontamination, tiling
from bounceback.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    BENCHMARK,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    write_corpus,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(pattern, text, min_tile):
    """Repeatedly mark the longest common run of unmarked words, breaking ties by position.

    Stop when no run has at least ``min_tile`` words.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        run_lengths = {}
        for pattern_pos in reversed(range(len(pattern))):
            for text_pos in range(len(text)):
                if (
                    pattern[pattern_pos] is not None
                    and pattern[pattern_pos] == text[text_pos]
                ):
                    run_lengths[pattern_pos, text_pos] = (
                        run_lengths.get((pattern_pos + 1, text_pos + 1), 0) + 1
                    )
        length = max(run_lengths.values(), default=0)
        if length < min_tile:
            return tiles
        pattern_pos, text_pos = min(
            start for start, run_length in run_lengths.items() if run_length == length
        )
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_tile):
    actual = tiling.find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_tile
    )
    assert actual == reference_greedy_tiling(pattern, text, min_tile)


def test_word_hashes_ignore_case_position_and_punctuation():
    texts = pa.array(["Été, 12 “ab”—ba", "", "?!", "  été 12\u00a0AB\nba.", "東京ab"])
    hashes, counts = tiling.hash_words(texts, tiling.folding_table())
    assert counts.tolist() == [4, 0, 0, 4, 3]
    assert hashes[:4].tolist() == hashes[4:8].tolist() and hashes[2] == hashes[10]
    assert len(set(hashes.tolist())) == 6


def test_find_leaks_matches_all_pairs_tiling(spark):
    rng = random.Random(3)
    phrases = [generate_text(n, rng.randint(3, 9)) for n in range(14)]
    items = [
        (n, " ".join(rng.choices(phrases, range(14, 0, -1), k=4))) for n in range(25)
    ]
    docs = [
        (n, " ".join(rng.choices([*phrases, generate_text(-n, 30)], k=5)))
        for n in range(60)
    ]

    expected = []
    for item_id, item in items:
        for doc_id, text in docs:
            pattern, words = (
                re.findall(r"\w+", content.lower()) for content in (item, text)
            )
            tiles = sorted(reference_greedy_tiling(pattern, words, 4))
            if (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))

    leaks = decontamination.find_leaks(
        make_dataframe(spark, docs), make_dataframe(spark, items, BENCHMARK)
    )
    actual = [(*row[:3], list(map(tuple, row.tiles))) for row in leaks.collect()]
    assert 50 < len(expected) < 1000 and sort_rows(actual) == sort_rows(expected)


def test_report_flags_only_verbatim_and_reordered_items(spark, tmp_path):
    words = [f"word{n}" for n in range(40)]
    item = " ".join(words)
    reordered = "! Filler. ".join(" ".join(words[i : i + 5]) for i in range(35, -1, -5))
    overlapping_docs = [
        (1, f"{generate_text(1, 30_000)}\n{item}"),
        (2, reordered.upper()),
        (2, reordered.upper()),
        (3, " ".join(words[:20])),
        (4, " ".join(words[:19] * 9)),
        (5, " ".join(reversed(words))),
    ]
    items = [
        (8, item),
        (7, item),
        (7, item),
        (9, None),
        (10, "word"),
        (None, "a a a a a a"),
    ]
    report = benchmark_contamination(
        spark,
        write_corpus(tmp_path, overlapping_docs + make_edge_case_rows(), [], items),
    )

    flagged = {
        1: (True, 2, 7, 1.0, 1),
        2: (True, 2, 7, 1.0, 8),
        3: (True, 2, 7, 0.5, 1),
        1010: (True, 1, None, 1.0, 1),
    }
    clean = (False, 0, None, 0.0, 0)
    expected = [
        (doc_id, *flagged.get(doc_id, clean))
        for doc_id, _ in overlapping_docs + make_edge_case_rows()
    ]
    assert sort_rows(report) == sort_rows(expected)


def test_empty_benchmark_drops_no_rows(spark):
    docs = make_dataframe(spark, make_edge_case_rows())
    filtered = decontamination.drop_contaminated(
        docs, make_dataframe(spark, [], BENCHMARK)
    )
    assert filtered.columns == docs.columns and sort_rows(filtered) == sort_rows(docs)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert benchmark_contamination(spark, empty_corpus).collect() == []
