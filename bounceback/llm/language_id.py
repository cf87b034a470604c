"""Language identification using a bidirectional GRU over UTF-8 bytes.

Texts are split into consecutive windows, which run through the network in large batches. The
network predicts language probabilities per byte, which are averaged to score each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.gru import PADDING, Network, predict_position_probabilities, train
from bounceback.llm.ragged import (
    to_list_array,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from bounceback.llm.tasks import map_texts
from bounceback.workspace import materialize_lookup

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 64

_WINDOWS_PER_BATCH = 1024
_SAMPLING_HASH_RANGE = 2**52


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages and the trained network (None if there are no languages)."""

    languages: tuple[str, ...]
    network: Network | None

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its mean probability."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            windows, n_windows = _build_windows(texts)
            window_sums = np.hstack(
                [probs.sum(axis=1) for probs in self._label(windows)]
            )
            pooled = np.array(
                [row_sums(lang_sums, n_windows) for lang_sums in window_sums]
            )
            has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            pooled = pooled[:, has_letter] / pooled[:, has_letter].sum(axis=0)
            labels[has_letter], scores[has_letter] = pooled.argmax(axis=0), pooled.max(
                axis=0
            ).round(5)
        return to_struct_array(lang_pred=self._names(labels), score=scores)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        content, offsets = flatten_bytes(texts)
        labels = np.zeros(len(content), np.intp)
        if self.languages:
            windows, _ = _build_windows(texts)
            labels = np.hstack([probs.argmax(axis=0) for probs in self._label(windows)])
            labels = labels.T[windows.T != PADDING]
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        n_spans = np.diff(np.searchsorted(boundaries, offsets))
        text_starts = np.repeat(offsets[:-1], n_spans)
        names = self._names(labels[boundaries[:-1]])
        spans = to_struct_array(
            start=boundaries[:-1] - text_starts,
            stop=boundaries[1:] - text_starts,
            lang=names,
        )
        return to_list_array(spans, n_spans)

    def _label(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        yield np.zeros((len(self.languages), WINDOW_BYTES, 0), np.float32)
        for start in range(0, windows.shape[1], _WINDOWS_PER_BATCH):
            batch = windows[:, start : start + _WINDOWS_PER_BATCH].astype(
                np.intp, order="C"
            )
            yield predict_position_probabilities(self.network, batch)

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 32_768,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` using backpropagation through time.

    Training runs for ``steps`` batches on at most ``max_windows`` windows, hash-sampled from all
    parts of all texts and roughly balanced across languages, so the model is independent of ids,
    row order and partitioning. Rows with a null language or no letters are excluded.
    ``hidden_size`` is the state size per direction; raise it and ``steps`` for dozens of languages.
    """
    sample = _sample_windows(docs, max_windows, seed)
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _build_windows(sample["window"].combine_chunks())
    return LanguageModel(
        tuple(languages), train(windows, labels, hidden_size, steps, seed)
    )


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, its mean probability over all bytes.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """
    return map_texts(text, model.identify, "lang_pred string, score double")


def detect_language_spans(text: Column | str, model: LanguageModel) -> Column:
    """Return byte ranges (``start``, ``stop``) with their ``lang``; null text has no spans."""
    return map_texts(
        text, model.spans, "array<struct<start: long, stop: long, lang: string>>"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``detect_language`` fields for every input row.

    Duplicate rows and null ids are preserved. Other input columns are ignored, regardless of name.
    """
    predictions = docs.select("doc_id", detect_language("text", model).alias("found"))
    return predictions.select("doc_id", "found.*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, preserving all columns.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    prediction = detect_language("text", model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per window, and the window count per text."""
    content, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    n_windows = -(-n_bytes // WINDOW_BYTES)
    text_indices = lengths_to_row_indices(n_windows)
    window_positions = (
        np.arange(len(text_indices)) - lengths_to_offsets(n_windows)[text_indices]
    )
    remaining_bytes = n_bytes[text_indices] - WINDOW_BYTES * window_positions
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = content
    return windows.T, n_windows


def _sample_windows(docs: DataFrame, max_windows: int, seed: int) -> pa.Table:
    labelled = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    ).select("lang", F.col("text").cast("binary").alias("content"))
    n_bytes = F.length("content")
    n_windows = F.ceil(n_bytes / WINDOW_BYTES)
    window_counts = materialize_lookup(
        labelled.groupBy("lang").agg(F.sum(n_windows).alias("windows"))
    )
    samples_per_language = max_windows / max(window_counts.count(), 1)
    starts = F.sequence(F.lit(1), n_bytes, F.lit(WINDOW_BYTES))
    return (
        labelled.join(window_counts, "lang")
        .withColumn("text_hash", F.xxhash64("content", F.lit(seed)))
        .withColumn("start", F.explode_outer(starts))
        .withColumn(
            "ticket",
            F.pmod(F.xxhash64("text_hash", "start"), F.lit(_SAMPLING_HASH_RANGE))
            / _SAMPLING_HASH_RANGE,
        )
        .withColumn("turn", F.col("ticket") * F.col("windows"))
        .where(F.col("turn") < samples_per_language)
        .select(
            "turn",
            "lang",
            F.substring("content", "start", WINDOW_BYTES).alias("window"),
        )
        .distinct()
        .orderBy("turn", "lang", "window")
        .limit(max_windows)
        .toArrow()
    )
