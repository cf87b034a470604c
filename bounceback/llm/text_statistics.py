"""Document-level text quality statistics, each scaled to roughly [0, 1]."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from bounceback.llm.ragged import (
    to_list_array,
    flatten_bytes,
    lengths_to_row_indices,
    row_sums,
    split_words,
    drop_empty_strings,
)
from bounceback.llm.tasks import map_texts

# ASCII character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".?",
    "pauses": ",;:",
    "exclamations": "!",
    "separators": "|/\\<>",
    "symbols": "#$%&*+=@^_`~{}[]",
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "length",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_pairs",
    "repeated_lines",
    "unfinished_lines",
)


def compute_text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` of ``text`` as an array column; all zeros for null or empty text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            measure(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return map_texts(text, compute_batch, "array<float>")


def to_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert the output of ``compute_text_statistics`` to a matrix with one row per text."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, with sqrt-scaled ratios and log-scaled lengths."""
    content, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    words, n_words = split_words(texts)
    lines, n_lines = drop_empty_strings(pc.split_pattern(texts, "\n"))
    word_bytes = pc.binary_length(words).to_numpy()
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim(lines, " \t\r\"')”»"), -1)
    is_terminated = pc.is_in(last_chars, pa.array(list(".!?。"))).to_numpy(
        zero_copy_only=False
    )

    byte_counts = _count_character_classes(content, n_bytes)
    word_counts = _count_word_repetitions(_dictionary_encode(words), n_words)
    word_counts["short_words"] = row_sums(word_bytes <= _SHORT_WORD_BYTES, n_words)
    line_counts = {
        "repeated_lines": _count_repeated_codes(
            _dictionary_encode(lines), lengths_to_row_indices(n_lines), len(texts)
        )[0],
        "unfinished_lines": row_sums(~is_terminated, n_lines),
    }
    stats = {
        "length": np.log1p(n_bytes) / 16,
        "word_length": np.log1p(row_sums(word_bytes, n_words) / np.maximum(n_words, 1))
        / 3,
        "line_length": np.log1p(n_words / np.maximum(n_lines, 1)) / 8,
    }
    for counts, totals in (
        (byte_counts, n_bytes),
        (word_counts, n_words),
        (line_counts, n_lines),
    ):
        stats |= {
            name: np.sqrt(count / np.maximum(totals, 1))
            for name, count in counts.items()
        }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _count_character_classes(
    content: np.ndarray, n_bytes: np.ndarray
) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(np.arange(len(n_bytes)) * 256, n_bytes)
    bin_indices += content
    histograms = np.bincount(bin_indices, minlength=len(n_bytes) * 256).reshape(-1, 256)
    return {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _count_word_repetitions(
    words: np.ndarray, n_words: np.ndarray
) -> dict[str, np.ndarray]:
    row_indices = lengths_to_row_indices(n_words)
    n_texts = len(n_words)
    bigram_ends = np.flatnonzero(row_indices[1:] == row_indices[:-1]) + 1
    first = words[bigram_ends - 1]
    second = words[bigram_ends]
    n_duplicates, max_counts = _count_repeated_codes(words, row_indices, n_texts)
    bigrams = first * (words.max(initial=0) + 1) + second
    return {
        "repeated_words": n_duplicates,
        "commonest_word": max_counts,
        "stutters": np.bincount(
            row_indices[bigram_ends[first == second]], minlength=n_texts
        ),
        "repeated_pairs": _count_repeated_codes(
            bigrams, row_indices[bigram_ends], n_texts
        )[0],
    }


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_codes(
    codes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of duplicate codes and the count of the most frequent code per text."""
    unique_keys, counts = np.unique(codes * n_texts + row_indices, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, unique_keys % n_texts, counts)
    return np.bincount(unique_keys % n_texts, counts - 1, n_texts), max_counts
