"""Tokenization that encodes only distinct words, which are far fewer than the total word count.

Texts are split into pieces where whitespace follows a visible character, and where a comma or
period follows a letter. Standard byte-level BPE tokenizers never merge across these boundaries, so
tokenizing the pieces gives exactly the same ids as tokenizing the whole text.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bounceback.llm.ragged import unflatten_bytes, flatten_bytes, row_sums

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 48
_PROBE_TEXT = (
    "In the  end,\u00a0 it's 12 345 of them .\n\n New \u0301line\t - été 東京 "
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file, resolving a relative path against ``$TOKENIZER_DIR`` if set.

    Raises ValueError if a probe text gives different ids when tokenized in pieces and as a whole.
    """
    resolved_path = Path(os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), path)
    tokenizer = Tokenizer.from_str(resolved_path.read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT + " ".join(
        map(str, tokenizer.get_added_tokens_decoder().values())
    )
    pieces = split_into_pieces(pa.array([probe]))[0].to_pylist()
    piece_encoding = tokenizer.encode(
        pieces, is_pretokenized=True, add_special_tokens=False
    )
    if piece_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"{resolved_path} has tokens that reach across words, which is not supported"
        )
    return tokenizer


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the flattened pieces and the piece count per text."""
    content, offsets = flatten_bytes(texts)
    tail = content[3:]
    whitespace = (
        np.flatnonzero((tail == ord(" ")) | ((tail >= ord("\t")) & (tail <= ord("\r"))))
        + 3
    )
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    may_follow_whitespace = (
        (content[whitespace - 1] <= ord(" "))
        | (content[whitespace - 2] == 0xC2)
        | ((content[whitespace - 3] >= 0xE1) & (content[whitespace - 3] <= 0xE3))
    )
    punctuation = np.flatnonzero((tail == ord(",")) | (tail == ord("."))) + 3
    follows_letter = (content[punctuation - 1] >= ord("a")) & (
        content[punctuation - 1] <= ord("z")
    )

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[whitespace[~may_follow_whitespace]] = (
        is_boundary[punctuation[follows_letter]]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(content, boundaries).view(pa.large_string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


class PieceCache:
    """Encodes texts, calling ``encode_pieces`` only for cache misses.

    ``encode_pieces`` returns the token ids of each piece as the bytes of an int32 array.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]]):
        self._encode_new = encode_pieces
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        pieces, n_pieces = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, distinct_pieces))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached = distinct_pieces[miss_indices].tolist()
        has_capacity = len(self._known) < _MAX_CACHED_PIECES
        for i, piece, ids in zip(
            miss_indices, uncached, self._encode_new(uncached), strict=True
        ):
            packed_ids[i] = ids
            if has_capacity and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[piece] = ids
        content, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = content.view(np.int32)
        return ids, row_sums(np.diff(offsets), n_pieces) // ids.itemsize
