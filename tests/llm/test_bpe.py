"""Test the backtracking encoder against rank-based BPE and the codec against ``tokenizers``."""

import hashlib
import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import bpe
from bounceback.llm.backtracking import BacktrackingEncoder
from bounceback.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    load_reference_tokenizer,
    plan_of,
    read_stored_texts,
    sort_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\u0301",
    "'s",
    "'",
    "the",
    "A",
]
FRAGMENTS += ["1", ".", "=", "Σ", "İ", "が", "<|endoftext|>", "<|", "</w>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codec_and_library(request):
    return bpe.Codec(request.param), load_reference_tokenizer(request.param)


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", min_size=1, max_size=30))
)
def test_backtracking_matches_rank_based_merging(rng, words):
    tokens, merges = ["a", "b", "a$", "b$"], []
    for _ in range(25):
        pair = rng.choice([token for token in tokens if "$" not in token]), rng.choice(
            tokens
        )
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder(
        {token: n for n, token in enumerate(tokens)}, merges, "ab", "$"
    )
    for word in words:
        expected = reference_bpe_merge([*word[:-1], word[-1] + "$"], merges)
        assert [tokens[token_id] for token_id in encoder.encode(word)] == expected


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_codec_matches_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(row, False) for row in expected
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
def test_bpe_digests_match_reference_tokenizer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_stored_texts(data_dir):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        results = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(r.encode()).hexdigest() for r in results),
            )
        )

    digests = bpe_digests(spark, data_dir)
    assert plan_of(digests).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        digests
    )
    assert sort_rows(digests) == sort_rows(expected)


def test_byte_level_id_columns_decode_to_original_text(spark):
    codec = bpe.Codec(BYTE_TOKENIZER)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    round_tripped = make_dataframe(spark, rows).select(
        "doc_id", bpe.decode(bpe.encode("text", codec), codec)
    )
    assert sort_rows(round_tripped) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )

    partial_utf8_token_id = 127
    edge_case_ids = [(None,), ([],), ([64, None, -1, 999_999, partial_utf8_token_id],)]
    decoded = spark.createDataFrame(edge_case_ids, "ids array<int>").select(
        bpe.decode("ids", codec)
    )
    assert sort_rows(decoded) == [("",), ("",), ("a\ufffd",)]


def test_rejects_unsupported_tokenizer_features(tmp_path):
    config = json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str())
    config["added_tokens"][0]["lstrip"] = True
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="lstrip"):
        bpe.Codec(str(tmp_path / "stripping.json"))
