"""Binary part files that tasks read and write directly, on any filesystem PyArrow supports."""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PartWriter:
    """Writes one task attempt's part file under ``folder_uri``.

    Data goes to a hidden temporary file, which is renamed on completion using the partition id and
    a content hash. A retry therefore produces either an identical file or one with a different
    name, and never corrupts a file referenced by a committed index.
    """

    def __init__(self, folder_uri: str, suffix: str):
        self.part = TaskContext.get().partitionId()
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._suffix = suffix
        self._draft = f"{self._folder}/_{uuid.uuid4().hex}"
        self._stream = None
        self._digest = hashlib.sha256()

    def append(self, content: bytes) -> int:
        """Append ``content`` and return its start offset."""
        if self._stream is None:
            self._system.create_dir(self._folder)
            self._stream = self._system.open_output_stream(
                self._draft, None, buffer_size=2**20
            )
        offset = self._stream.tell()
        self._stream.write(content)
        self._digest.update(content)
        return offset

    def finish(self) -> str | None:
        """Commit the file and return its final name, or None if nothing was appended."""
        if self._stream is None:
            return None
        self._stream.close()
        file_name = (
            f"part-{self.part:07d}-{self._digest.hexdigest()[:16]}{self._suffix}"
        )
        self._system.move(self._draft, f"{self._folder}/{file_name}")
        return file_name


def add_file_names(write_log: DataFrame, join_keys: list[str]) -> DataFrame:
    """Populate ``file`` for each entry in ``write_log`` from its part file's commit row.

    There is one commit row per task and file, which bounds the broadcast size.
    """
    commits = write_log.where(F.col("file").isNotNull()).select(*join_keys, "file")
    return (
        write_log.where(F.col("file").isNull())
        .drop("file")
        .join(F.broadcast(commits), join_keys, "left")
    )


def read_ranges(folder_uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Read only the byte ranges given by ``file``, ``offset`` and ``length`` in ``entries``."""
    filesystem, path = FileSystem.from_uri(folder_uri)
    ranges = zip(
        *(entries[name].to_pylist() for name in ("file", "offset", "length")),
        strict=True,
    )
    for name, file_ranges in groupby(ranges, itemgetter(0)):
        with filesystem.open_input_file(f"{path}/{name}") as stream:
            for offset, lengths in _coalesce_adjacent_ranges(file_ranges):
                reader = pa.BufferReader(stream.read_at(sum(lengths), offset))
                yield from map(reader.read, lengths)


def _coalesce_adjacent_ranges(
    ranges: Iterator[tuple[str, int, int]],
) -> list[tuple[int, list[int]]]:
    """Merge adjacent ranges so they are fetched in one request, which matters on object stores."""
    coalesced, end = [], None
    for _, offset, length in ranges:
        if offset != end:
            coalesced.append((offset, []))
        coalesced[-1][1].append(length)
        end = offset + length
    return coalesced
