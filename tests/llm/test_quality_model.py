"""Test the quality classifier's components against direct computation and its held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from bounceback.llm import quality_model
from bounceback.llm.queries import quality_scores
from bounceback.llm.text_statistics import STATISTICS, measure
from tests.llm.corpus import (
    LABELS,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_stored_table,
    sort_rows,
    write_corpus,
)
from tests.support import to_pandas

# Odd-numbered IDs are synthetic spam.
ROWS = [
    (n, generate_text(n).upper().replace(" ", "!! ") if n % 2 else generate_text(n))
    for n in range(90)
]
TRUE_LABELS = [(n, 1 - n % 2) for n in range(90)]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_computes_statistics_for_short_text():
    stats = measure(pa.array(["", "go go go\nStop 12.\ngo go go", " "]))
    ratios = dict(zip(STATISTICS, stats[1] ** 2))
    expected = {
        "capitals": 1 / 26,
        "digits": 2 / 26,
        "short_words": 7 / 8,
        "repeated_words": 5 / 8,
        "commonest_word": 6 / 8,
        "stutters": 4 / 8,
        "repeated_pairs": 3 / 8,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 2 / 3,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    assert not stats[0].any() and np.isfinite(stats).all()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).uniform(0, 0.5, (20, len(STATISTICS)))
    features = quality_model.FourierFeatures.draw(20_000, 0.7, seed=1).of(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 0.7**2)), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    sums = np.array([0.0, 2, 1, 1, 4])
    counts = np.array([2, 2, 4, 2, 4])
    scores, probabilities = quality_model.fit_isotonic_curve(
        np.arange(5.0), sums, counts
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 2, 4], [0, 0.5, 1])


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    docs = make_dataframe(spark, ROWS).repartition(5)
    doc_stats = quality_model.compute_document_statistics(docs)
    labels = make_dataframe(spark, TRUE_LABELS, LABELS)
    model = quality_model.fit_quality_model(
        doc_stats, labels, frequencies=16, penalty=0.5
    )

    design = model.features.of(measure(pa.array([text for _, text in ROWS])))
    targets = np.array([label for _, label in TRUE_LABELS])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.5 * np.eye(33), design.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-9)
    scores_from_text = docs.select("doc_id", quality_model.quality_score("text", model))
    assert sort_rows(scores_from_text) == sort_rows(
        quality_model.score_document_statistics(doc_stats, model)
    )


def test_fit_includes_all_rows_of_hot_key(spark, tiny_slices):
    rows = ROWS + [(0, generate_text(-n)) for n in range(45)]
    doc_stats = quality_model.compute_document_statistics(
        make_dataframe(spark, rows + [(None, "no id")] * 45)
    )
    labels = make_dataframe(spark, [*TRUE_LABELS, (None, 0)], LABELS)
    model = quality_model.fit_quality_model(
        doc_stats, labels, frequencies=16, penalty=0.5
    )

    design = model.features.of(measure(pa.array([text for _, text in rows])))
    targets = np.array([dict(TRUE_LABELS)[doc_id] for doc_id, _ in rows])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.5 * np.eye(33), design.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-9)


def test_scores_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    rows = ROWS + make_edge_case_rows()
    edge_case_labels = [(None, 0), (2, None), (4, 1), (4, 1), (77_777, 0)]
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in TRUE_LABELS
    ]
    baseline_scores = quality_scores(
        spark, write_corpus(tmp_path / "a", rows, TRUE_LABELS)
    ).collect()
    flipped_label_scores = quality_scores(
        spark, write_corpus(tmp_path / "b", rows, flipped_labels + edge_case_labels)
    )

    assert sort_rows(baseline_scores) == sort_rows(flipped_label_scores)
    assert sort_rows(row[:2] for row in baseline_scores) == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in baseline_scores
    )
    assert {(row.doc_id, row.predicted) for row in baseline_scores} >= set(TRUE_LABELS)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    doc_stats = quality_model.compute_document_statistics(
        make_dataframe(spark, ROWS[:3])
    )
    model = quality_model.fit_quality_model(
        doc_stats, make_dataframe(spark, labels, LABELS)
    )
    actual = quality_model.score_document_statistics(doc_stats, model)
    assert sort_rows(actual) == [(doc_id, score) for doc_id in range(3)]


def test_held_out_accuracy(spark, medium_dir):
    scores = to_pandas(quality_scores(spark, medium_dir)).query("held_out")
    labelled = scores.merge(read_stored_table(medium_dir, "labels").to_pandas())
    assert (labelled.predicted == labelled.quality).mean() > 0.97


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert quality_scores(spark, empty_corpus).collect() == []
