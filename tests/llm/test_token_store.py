"""Test that sequential and random-access token store reads match the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from bounceback.llm.queries import BYTE_TOKENIZER, stored_token_ids
from bounceback.llm.token_store import (
    TokenStore,
    _sample_text_slices,
    write_token_store,
)
from tests.llm.corpus import (
    make_dataframe,
    load_reference_tokenizer,
    generate_text,
    read_stored_texts,
    sort_rows,
)
from tests.support import SimulatedCrash, settings, stop_before_commit

ROWS = [(n, generate_text(n, 30)) for n in range(600)]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store") / "with space")
    with settings(spark, NO_COALESCE_CONF):
        return write_token_store(
            make_dataframe(spark, ROWS[::-1]), store_dir, BYTE_TOKENIZER, end_id=2
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
def test_stored_ids_match_reference_tokenizer(spark, request, ids_of, folder):
    data_dir = request.getfixturevalue(folder)
    with settings(spark, NO_COALESCE_CONF):
        actual = sorted(
            stored_token_ids(spark, data_dir).collect(), key=lambda row: row.start
        )

    encoded = [
        (doc_id, np.array(ids_of(text), "<u4"))
        for doc_id, text in read_stored_texts(data_dir)
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert sort_rows((r.doc_id, r.n_tokens, r.ids_crc32) for r in actual) == sort_rows(
        expected
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)]).tolist()
    assert [row.start for row in actual] == offsets[:-1]


def test_files_are_standard_zstd_and_dictionary_improves_compression(store, ids_of):
    part_files = sorted(Path(store.path, "frames").iterdir())
    frames = b"".join(path.read_bytes() for path in part_files)
    dictionary = zstandard.ZstdCompressionDict(
        Path(store.path, "dictionary.zdict").read_bytes()
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    documents = [np.array(ids_of(text), "<u2").tobytes() for _, text in ROWS]

    assert len(part_files) > 1 and reader.read() == b"".join(documents)
    assert len(frames) < 0.9 * sum(
        len(zstandard.compress(document)) for document in documents
    )


def test_dictionary_learns_shared_footer_of_long_documents(spark, tmp_path, ids_of):
    footer = generate_text("footer", 150, "bb")
    rows = [(n, generate_text(n, 900 + n) + "\n" + footer) for n in range(200)]
    assert min(text.index(footer) for _, text in rows) > 4096
    store = write_token_store(
        make_dataframe(spark, rows), str(tmp_path), BYTE_TOKENIZER, end_id=2
    )

    encoded_footer = np.array(ids_of(footer), "<u2").tobytes()
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(store.dictionary)
    )
    assert len(compressor.compress(encoded_footer)) < 0.5 * len(
        zstandard.compress(encoded_footer)
    )


def test_sampling_respects_byte_budget_and_covers_all_sections(spark):
    text = "".join(generate_text(lang, 20_000, lang) for lang in ("aa", "bb", "cc"))
    docs_df = make_dataframe(spark, [(1, text), (2, text), (3, "")])
    sample = "".join(_sample_text_slices(docs_df, 100_000).to_pylist())

    assert 50_000 < len(sample.encode()) <= 100_000
    assert all(syllable in sample for syllable in ("ka", "sch", "жа"))
    assert (
        "".join(_sample_text_slices(docs_df.repartition(3), 100_000).to_pylist())
        == sample
    )


def test_reads_individual_documents_via_index(store, ids_of):
    actual_df = store.read(F.col("doc_id").isin(3, 4, 411)).select("doc_id", "ids")
    assert sort_rows(actual_df) == [
        (doc_id, ids_of(ROWS[doc_id][1])) for doc_id in (3, 4, 411)
    ]


def test_32_bit_ids_survive_failed_overwrite_and_corrupt_dictionary_raises(
    spark, tmp_path, ids_of
):
    store_dir = str(tmp_path / "tokens")
    large_end_id = 70_000
    original = write_token_store(
        make_dataframe(spark, [(1, "Hi there")]),
        store_dir,
        BYTE_TOKENIZER,
        large_end_id,
    )
    with stop_before_commit("tokens", 1), pytest.raises(SimulatedCrash):
        write_token_store(
            make_dataframe(spark, [(2, "lost")]),
            store_dir,
            BYTE_TOKENIZER,
            large_end_id,
        )
    committed_df = TokenStore.open(spark, store_dir).read().select("doc_id", "ids")
    assert sort_rows(committed_df) == [(1, ids_of("Hi there", large_end_id))]

    Path(original.path, ".dictionary.zdict.crc").unlink()
    Path(original.path, "dictionary.zdict").write_bytes(b"made up to corrupt the store")
    with pytest.raises(ValueError, match="hash in the manifest"):
        TokenStore.open(spark, store_dir)
