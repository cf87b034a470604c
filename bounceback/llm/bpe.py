"""Encode and decode text columns with a byte-level BPE vocabulary.

Output matches the ``tokenizers`` library with ``add_special_tokens=False``. That library handles
only normalization and pre-tokenization here. Encoding uses the backtracking encoder, and decoding
uses an offset table.
"""

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.backtracking import BacktrackingEncoder
from bounceback.llm.pieces import PieceCache, load_tokenizer
from bounceback.llm.ragged import (
    to_list_array,
    to_struct_array,
    unflatten_bytes,
    lengths_to_offsets,
    row_sums,
)
from bounceback.llm.tasks import bounded_ranges, map_texts


class Codec:
    """Encoder and decoder for a ``tokenizers`` file. Raises ValueError for unsupported features."""

    def __init__(self, tokenizer_file: str):
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        alphabet = _build_byte_alphabet()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._words = BacktrackingEncoder(
            model["vocab"], model["merges"], alphabet, model["end_of_word_suffix"] or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._cache = PieceCache(self._encode_pieces)

        # Without a decoder, the raw token strings are joined with spaces.
        self._gap = b"" if config["decoder"] else b" "
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            (
                bytes(map(alphabet.get, token))
                if config["decoder"] and alphabet.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]
        self._token_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._token_offsets = lengths_to_offsets(
            np.array([len(token) for token in token_bytes])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._cache.encode(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._token_offsets) - 1)
        lengths = row_sums(
            in_vocab, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = unflatten_bytes(self._token_bytes, self._token_offsets).take(
            ids[in_vocab]
        )
        joined = pc.binary_join(
            to_list_array(tokens, lengths), pa.scalar(self._gap, tokens.type)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids = array("i")
            for part in self._special.split(piece):
                if part in self._special_ids:
                    ids.append(self._special_ids[part])
                    continue
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids.fromlist(self._words.encode(word))
            yield ids.tobytes()


def encode(text: Column | str, codec: Codec) -> Column:
    """Encode ``text`` as token ids without truncation. Null or empty text yields an empty array.

    Special token strings in the text are encoded as their special token ids.
    """
    return map_texts(text, codec.encode, "array<int>")


def decode(ids: Column | str, codec: Codec) -> Column:
    """Decode ``ids`` to text, including special tokens. A null array yields an empty string.

    Null and out-of-vocabulary ids are skipped. Invalid UTF-8 becomes replacement characters.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from (
                codec.decode(batch[row_slice]) for row_slice in bounded_ranges(lengths)
            )

    return F.arrow_udf(decode_batches, "string")(ids)


def encode_and_decode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``decoded`` text in a single pass with no shuffle.

    Emits one row per input row, including duplicates and rows with a null ``doc_id``. Null text is
    treated as empty, and runtime is linear in text and word length. Other columns are ignored.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, decoded=codec.decode(ids))

    result_col = map_texts("text", round_trip, "ids array<int>, decoded string")
    return docs_df.select("doc_id", result_col.alias("coded")).select(
        "doc_id", "coded.*"
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte
        for code_point, byte in enumerate(non_printable, start=256)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    feature_checks = {
        "a model other than BPE": model["type"] != "BPE",
        "no byte-level splitter": '"ByteLevel"'
        not in json.dumps(config["pre_tokenizer"]),
        "a decoder that is not byte-level": decoder and decoder["type"] != "ByteLevel",
        **{option: model.get(option) for option in model_options},
        **{
            flag: any(token[flag] for token in config["added_tokens"])
            for flag in token_flags
        },
    }
    if unsupported := [
        feature for feature, present in feature_checks.items() if present
    ]:
        raise ValueError(f"unsupported tokenizer: it has {', '.join(unsupported)}")
