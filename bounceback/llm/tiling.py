"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993) over sequences of word hashes."""

import unicodedata
from collections import defaultdict, deque
from functools import cache

import numpy as np
import pyarrow as pa

from bounceback.llm.ragged import lengths_to_offsets

Tile = tuple[int, int, int]

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_PLANES_WITH_LETTERS = 4
_STANDALONE_FLAG = 1 << 31


@cache
def folding_table() -> np.ndarray:
    """Build a lookup table from code point to case-folded code point, or 0 for word separators.

    Words consist of letters, digits and combining marks. Wide letters, such as Chinese characters,
    are flagged as standalone words.
    """
    table = np.zeros(_PLANES_WITH_LETTERS << 16, np.uint32)
    for code in range(len(table)):
        character = chr(code)
        category = unicodedata.category(character)
        if category[0] in "LMN":
            is_standalone = (
                category == "Lo" and unicodedata.east_asian_width(character) == "W"
            )
            table[code] = ord(character.casefold()[0]) | (
                _STANDALONE_FLAG if is_standalone else 0
            )
    return table


def hash_words(
    texts: pa.Array, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the word count of each text."""
    strings = texts.to_pylist()
    encoded = " ".join(["", *strings, ""]).encode("utf-32-le")
    codes = fold_table.take(np.frombuffer(encoded, "<u4"), mode="clip")
    in_word = codes > 0
    is_standalone = codes >= _STANDALONE_FLAG
    starts = (
        np.flatnonzero(
            in_word[1:] & (~in_word[:-1] | is_standalone[:-1] | is_standalone[1:])
        )
        + 1
    )

    # Separators are 0, so summing up to the start of the next word does not change the hash.
    powers = _powers(_BASE, len(codes))
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_INVERSE_BASE, len(codes), 2**64)
    )
    hashes = _mix_hashes(np.add.reduceat(powers * codes, starts) * inverse_powers)
    text_starts = lengths_to_offsets(np.array([len(string) + 1 for string in strings]))
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each ``length``-word window in O(len(words)) time."""
    n_windows = max(len(words) - length + 1, 0)
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * _powers(
        _INVERSE_BASE, n_windows
    )


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_tile_length: int
) -> list[Tile]:
    """Return non-overlapping matches as (pattern start, text start, length) tuples.

    Repeatedly marks the longest unmarked match until none of at least ``min_tile_length`` words
    remains. Ties are broken by the earliest position in the pattern, then in the text.
    """
    sequences = [(words, np.zeros(len(words), bool)) for words in (pattern, text)]
    tiles: list[Tile] = []
    length = min(len(pattern), len(text))
    while length := _find_longest_match_length(sequences, min_tile_length, length):
        tiles += _mark_matches(sequences, length)
        length -= 1
    return tiles


def _find_longest_match_length(
    sequences: list[tuple[np.ndarray, np.ndarray]], low: int, high: int
) -> int:
    """Binary search for the longest unmarked match length, returning 0 if it is below ``low``.

    Tries ``high`` first because leaked text is often copied verbatim.
    """
    longest, length = 0, high
    while low <= high:
        pattern_hashes, text_hashes = (
            _hash_unmarked_windows(*sequence, length)[1] for sequence in sequences
        )
        if set(pattern_hashes).isdisjoint(text_hashes):
            high = length - 1
        else:
            longest, low = length, length + 1
        length = (low + high) // 2 if longest else low
    return longest


def _mark_matches(
    sequences: list[tuple[np.ndarray, np.ndarray]], length: int
) -> list[Tile]:
    (pattern, pattern_marks), (text, text_marks) = sequences
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *_hash_unmarked_windows(text, text_marks, length), strict=True
    ):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(
        *_hash_unmarked_windows(pattern, pattern_marks, length), strict=True
    ):
        pattern_span = slice(start, start + length)
        while starts_by_hash[window_hash] and not pattern_marks[pattern_span].any():
            text_start = starts_by_hash[window_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if not text_marks[text_span].any() and np.array_equal(
                pattern[pattern_span], text[text_span]
            ):
                pattern_marks[pattern_span] = text_marks[text_span] = True
                tiles.append((start, text_start, length))
    return tiles


def _hash_unmarked_windows(
    words: np.ndarray, marks: np.ndarray, length: int
) -> tuple[list, list]:
    cumulative_marks = lengths_to_offsets(marks)
    starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
    return starts.tolist(), hash_windows(words, length)[starts].tolist()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Break the linearity of word hashes, which would otherwise propagate to window hashes."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))
