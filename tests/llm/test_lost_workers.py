"""Test that stores written directly by Spark tasks stay consistent after worker failures."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from bounceback.llm import warc
from bounceback.llm.part_files import PartWriter
from bounceback.llm.queries import BYTE_TOKENIZER
from bounceback.llm.token_store import TokenStore, write_token_store
from bounceback.llm.warc_derivatives import Derivatives, build_derivatives
from bounceback.session import build_session
from bounceback.workspace import create_literal_table
from tests.llm.corpus import (
    make_dataframe,
    load_reference_tokenizer,
    generate_text,
    sort_rows,
)

ROWS = [(n, generate_text(n)) for n in range(40)]
END_ID = 2


def inject_writer_failures():
    """Crash a task's first attempt mid-write and its second attempt after it completes a file."""
    append = PartWriter.append
    finish = PartWriter.finish

    def crash_after(method, attempt):
        def wrapper(*args):
            result = method(*args)
            if TaskContext.get().attemptNumber() == attempt:
                os._exit(1)
            return result

        return wrapper

    return mock.patch.multiple(
        PartWriter, append=crash_after(append, 0), finish=crash_after(finish, 1)
    )


def make_response_record(doc_id, text):
    """Build a synthetic WARC response record."""
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:test:{doc_id}>")]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n{text}"
    return warc.format_record(fields, block.encode())


def write_stores(folder):
    spark = build_session("local[2,3]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    crawl = create_literal_table(
        spark, [(make_response_record(*row),) for row in ROWS], "record binary"
    )
    with spark, inject_writer_failures():
        write_token_store(
            make_dataframe(spark, ROWS), f"{folder}/tokens", BYTE_TOKENIZER, END_ID
        )
        build_derivatives(crawl, f"{folder}/derived")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the stores in a subprocess, because the shared session never retries tasks."""
    path = str(tmp_path_factory.mktemp("lost_workers"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_stores, path).result()
    return path


def test_token_store_contains_each_document_exactly_once(spark, folder):
    store = TokenStore.open(spark, f"{folder}/tokens")
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected, start = [], 0
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        expected.append((doc_id, start, ids))
        start += len(ids)

    assert any(Path(store.path, "frames").glob("_*")), "no attempt died while writing"
    assert sort_rows(store.read().select("doc_id", "start", "ids")) == sort_rows(
        expected
    )


def test_derived_archives_contain_each_response_exactly_once(spark, folder):
    derived = Derivatives.open(spark, f"{folder}/derived")
    archives_dir = Path(derived.path, "archives")
    converted = (
        derived.read().where("warc_type = 'conversion'").select("refers_to", "content")
    )

    assert any(archives_dir.glob("_*")), "no attempt died while writing"
    assert sort_rows(converted) == sort_rows(
        (f"<urn:test:{doc_id}>", text) for doc_id, text in ROWS
    )
    assert warc.read_archives(spark, str(archives_dir)).count() == 2 * len(ROWS)
