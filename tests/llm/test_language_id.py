"""Test GRU gradients with finite differences and language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from bounceback.llm import gru, language_id
from bounceback.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    make_edge_case_rows,
    plan_of,
    generate_text,
    read_stored_table,
    sort_rows,
    write_corpus,
)
from tests.support import to_pandas

LANGUAGES = sorted(SYLLABLES)
ROWS = [
    (n, generate_text(n, lang=LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(45)
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit_language_model(
        make_dataframe(spark, ROWS), max_windows=300, steps=60
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, gru.PADDING, gru.PADDING]]).T
    labels = np.array([0, 1])

    def compute_loss(weights):
        probabilities = gru.predict_position_probabilities(weights, windows)[
            labels, :, [0, 1]
        ]
        return -np.log(probabilities[windows.T != gru.PADDING]).mean()

    gradient = gru.compute_loss_gradient(network, windows, labels)
    for name, param in network._asdict().items():
        delta = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: param + sign * delta}))
            for sign in (1, -1)
        )
        assert (getattr(gradient, name) * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, 1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(4, 2, np.random.default_rng(0))
    unpadded = gru.predict_position_probabilities(
        network, np.array([[5, 6, 7], [9, 6, 7], [5, 6, 9]]).T
    )
    padded = gru.predict_position_probabilities(
        network, np.array([[5, 6, 7, gru.PADDING, gru.PADDING]]).T
    )
    assert (
        padded[:, :3, 0] == pytest.approx(unpadded[:, :, 0], abs=1e-6)
        and not padded[:, 3:].any()
    )
    assert len(set(unpadded[0, 1])) == 3


def test_detects_dominant_language_and_spans_in_mixed_text(spark, model):
    prefix = generate_text("opening", 300, "bb") + " "
    body = generate_text("rest", 900, "aa")
    docs = make_dataframe(spark, [(1, prefix + body), (2, None)])
    predictions = docs.select(
        language_id.detect_language("text", model),
        language_id.detect_language_spans("text", model),
    )
    (language, spans), null_prediction = predictions.collect()
    n_bytes = len((prefix + body).encode())
    boundary = len(prefix.encode())
    assert language == ("aa", pytest.approx(1 - boundary / n_bytes, abs=0.05))
    assert null_prediction == (("und", 0.0), [])

    assert [span.start for span in spans] == [0, *(span.stop for span in spans[:-1])]
    labels = np.repeat(
        [span.lang for span in spans], [span.stop - span.start for span in spans]
    )
    assert (labels == np.where(np.arange(n_bytes) < boundary, "bb", "aa")).mean() > 0.97


def test_training_ignores_ids_order_partitioning_and_unlabelled_rows(spark, model):
    rows = (
        [(None, text, lang) for _, text, lang in reversed(ROWS)]
        + make_edge_case_rows()
        + [(7, "1", "dd")]
    )
    retrained_model = language_id.fit_language_model(
        make_dataframe(spark, rows).repartition(5), 300, steps=60
    )
    assert retrained_model.languages == model.languages
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_inference_runs_once_per_row_without_shuffle(spark, model):
    docs = make_dataframe(spark, ROWS)
    for transform in (language_id.identify_languages, language_id.keep_identified):
        plan = plan_of(transform(docs, model))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_classifies_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id, *_ in ROWS if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (doc_id, text, "secret" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in ROWS
    ]
    predictions = document_languages(
        spark, write_corpus(tmp_path, rows + make_edge_case_rows())
    ).collect()

    assert len(predictions) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row[:3] for row in predictions} >= {
        (doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang in ROWS
    }
    ids_without_letters = [
        (doc_id,)
        for doc_id, text in make_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    ]
    assert sort_rows(
        row[:1] for row in predictions if row.lang_pred == "und"
    ) == sort_rows(ids_without_letters)


def test_held_out_accuracy(spark, medium_dir):
    predictions = to_pandas(document_languages(spark, medium_dir)).query("held_out")
    labelled = predictions.merge(read_stored_table(medium_dir).to_pandas())
    assert (labelled.lang_pred == labelled.lang).mean() > 0.96


def test_model_without_labels_predicts_undetermined_and_keeps_text_with_letters(spark):
    docs = make_dataframe(spark, [(1, "some words"), (2, "123")])
    untrained_model = language_id.fit_language_model(docs)
    predictions = language_id.identify_languages(docs, untrained_model)
    assert sort_rows(predictions) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert sort_rows(
        language_id.keep_identified(docs, untrained_model).select("doc_id")
    ) == [(1,)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert document_languages(spark, empty_corpus).collect() == []
