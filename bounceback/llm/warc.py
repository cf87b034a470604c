"""Parse, serialize and read Web ARChive (WARC, ISO 28500) records."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from bounceback.llm.tasks import SLICE_BYTES

VERSION = "WARC/1.1"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(r"\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_MAX_HEADER_BYTES = 2**20


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of the header ``name`` (case-insensitive), or None if missing."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_message(raw: bytes) -> Message:
    """Parse ``raw`` into headers and a body, splitting at the first blank line.

    Folded headers are unfolded and malformed header lines are skipped.
    """
    header, *body = _BLANK_LINE.split(raw, maxsplit=1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _LINE_END.split(_HEADER_FOLD.sub(" ", text))
    parts = [line.partition(":") for line in lines]
    fields = [
        (name.strip(), value.strip(" \t")) for name, colon, value in parts if colon
    ]
    return Message(first_line, fields, b"".join(body))


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, trimming the body to its Content-Length.

    Raises ValueError if the record is invalid or truncated.
    """
    record = parse_message(raw)
    length = _parse_block_length(record)
    if len(record.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize ``block`` as a WARC record with non-null ``fields``, a digest and a length."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 ``algorithm:value`` digest; return None if missing or unsupported."""
    label, _, value = (expected or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or ``.gz`` archives into one (``file``, ``record``) row per record.

    ``path`` is a file, directory or glob. Files are streamed in parallel, and each task holds only
    a few records in memory at a time. A corrupt file fails the job with an error naming the file,
    rather than silently dropping its remaining records.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file_path"].to_pylist():
                try:
                    yield from _read_file(file)
                except (OSError, ValueError) as error:
                    raise ValueError(
                        f"cannot read the archive {file}: {error}"
                    ) from error

    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return paths_df.mapInArrow(read_files, "file string, record binary")


def _read_file(file: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(file)
    with io.BufferedReader(filesystem.open_input_stream(path), SLICE_BYTES) as stream:
        records = _split_records(stream)
        while batch := list(_take_up_to_bytes(SLICE_BYTES, records)):
            yield pa.record_batch({"file": [file] * len(batch), "record": batch})


def _take_up_to_bytes(
    remaining_bytes: int, records: Iterator[bytes]
) -> Iterator[bytes]:
    while remaining_bytes > 0 and (record := next(records, None)):
        remaining_bytes -= len(record)
        yield record


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    while len(header) < _MAX_HEADER_BYTES and (
        line := stream.readline(_MAX_HEADER_BYTES)
    ):
        if line.strip(b"\r\n"):
            header += line
        elif header:
            length = _parse_block_length(parse_message(header + line))
            block = stream.read(length)
            if len(block) < length:
                raise ValueError("the last record is cut short")
            yield b"".join([header, line, block, b"\r\n\r\n"])
            header = b""
    if header:
        raise ValueError("a record's fields do not end")


def _parse_block_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record with a Content-Length")
    return int(length)
