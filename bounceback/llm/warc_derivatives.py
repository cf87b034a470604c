"""Build metadata (WAT) and plain-text (WET) archives from web crawl responses.

Each task writes two files of individually gzipped records, so no shuffle is needed. An index stores
the location of each record. Derived ids are hashes of the source record and dates are copied from
it, so task retries produce byte-identical output.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm.part_files import PartWriter, read_ranges, add_file_names
from bounceback.llm.tasks import bounded_ranges, bounded_slices
from bounceback.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
)
from bounceback.llm.web_pages import Page, extract_payload, read_page
from bounceback.sources import files
from bounceback.sources.versions import VersionedFolder

SUFFIXES = {"metadata": ".warc.wat.gz", "conversion": ".warc.wet.gz"}

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_COLUMNS = {
    "refers_to": "string",
    "target_uri": "string",
    "warc_type": "string",
    "problem": "string",
    "part": "long",
    "offset": "long",
    "length": "long",
    "file": "string",
}
# Maps the WARC headers of a derived record to output column names.
_FIELD_COLUMNS = {
    "WARC-Type": "warc_type",
    "WARC-Record-ID": "record_id",
    "WARC-Refers-To": "refers_to",
    "WARC-Target-URI": "target_uri",
    "WARC-Date": "warc_date",
    "WARC-Block-Digest": "block_digest",
    "Source-Block-Digest": "source_block_digest",
    "Source-Payload-Digest": "source_payload_digest",
}
_RECORD_COLUMNS = dict.fromkeys([*_FIELD_COLUMNS.values(), "content"], "string")


@dataclass(frozen=True)
class Derivatives:
    """A committed version of a crawl's derived ``archives`` and their ``index``."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Derivatives":
        """Open the latest version in ``folder``."""
        return cls(spark, VersionedFolder(spark, folder).latest())

    def index(self) -> DataFrame:
        """Return each derived record's source and location, with any errors in ``problem``."""
        raw_index = self.spark.read.schema(_to_ddl(_INDEX_COLUMNS)).parquet(
            files.join(self.path, "index")
        )
        return (
            add_file_names(raw_index, ["part", "warc_type"])
            .select(*_INDEX_COLUMNS)
            .drop("part")
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the main headers and ``content``, optionally filtering the index by ``predicate``."""
        folder = files.uri(self.spark, files.join(self.path, "archives"))
        entries = self.index() if predicate is None else self.index().where(predicate)
        locations = entries.where(F.col("file").isNotNull()).select(
            "file", "offset", "length"
        )
        return locations.mapInArrow(
            lambda batches: _read_record_batches(batches, folder),
            _to_ddl(_RECORD_COLUMNS),
        )


def build_derivatives(
    records: DataFrame, folder: str, gzip_level: int = 3
) -> Derivatives:
    """Build WAT and WET archives from the binary ``record`` column as a new version in ``folder``.

    Each response produces a JSON metadata record with all its WARC and HTTP headers, digest
    validation results, title and links. HTML and plain-text responses, including empty ones, also
    produce a conversion record with the full text. Both reference the response's id and copy its
    URI, date and digests; headers missing from the source are omitted.

    Other record types are skipped. Null or malformed records and content that cannot be decoded
    are reported in the index's ``problem`` column. Duplicate responses produce identical duplicate
    records. Empty input produces an empty index. Other input columns are ignored.
    """
    spark = records.sparkSession
    with VersionedFolder(spark, folder).writing() as path:
        archives_uri = files.uri(spark, files.join(path, "archives"))
        records.select("record").mapInArrow(
            lambda batches: _write(batches, archives_uri, gzip_level),
            _to_ddl(_INDEX_COLUMNS),
        ).write.parquet(files.join(path, "index"))
    return Derivatives(spark, path)


def derive_records(raw: bytes | None) -> Iterator[tuple[dict, bytes | None]]:
    """Yield (index entry, record bytes) pairs derived from ``raw``; bytes are None for errors."""
    try:
        source = parse_record(raw or b"")
    except ValueError as error:
        yield {"problem": str(error)}, None
        return
    if source.get("WARC-Type") != "response":
        return

    source_ref = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
    }
    response = parse_message(source.body) if source.body.startswith(b"HTTP/") else None
    try:
        page = response and read_page(response)
    except ValueError as error:
        page = None
        yield {**source_ref, "problem": str(error)}, None

    block_digest = digest(source.body)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, str((warc_type, *source_ref.values(), block_digest))).urn}>"
        for warc_type in SUFFIXES
    }
    inherited_fields = [
        ("WARC-Refers-To", source_ref["refers_to"]),
        ("WARC-Target-URI", source_ref["target_uri"]),
        ("WARC-Date", source.get("WARC-Date")),
        ("Source-Block-Digest", source.get("WARC-Block-Digest")),
        ("Source-Payload-Digest", source.get("WARC-Payload-Digest")),
    ]
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _fields_to_dict(source),
        "Block-Digest": block_digest,
        "Block-Digest-Valid": digest_matches(
            source.get("WARC-Block-Digest"), source.body
        ),
        "Conversion-Record-ID": page and record_ids["conversion"],
        "Payload-Metadata": response
        and _build_response_metadata(source, response, page),
    }
    blocks = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)
    for warc_type, (content_type, content) in blocks.items():
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("Content-Type", content_type),
        ]
        record = format_record(
            fields + inherited_fields, content.encode(errors="replace")
        )
        yield {**source_ref, "warc_type": warc_type}, record


def _build_response_metadata(
    source: Message, response: Message, page: Page | None
) -> dict:
    payload = extract_payload(response)
    expected_digest = source.get("WARC-Payload-Digest")
    status_line = zip(
        ("Version", "Status", "Reason"), response.first_line.split(" ", 2)
    )
    metadata = {
        "Response-Message": dict(status_line),
        "Headers": _fields_to_dict(response),
        "Entity-Length": len(payload),
        "Entity-Digest": digest(payload),
        # Crawlers differ on whether the digest is computed before or after dechunking.
        "Entity-Digest-Valid": digest_matches(expected_digest, payload)
        or digest_matches(expected_digest, response.body),
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return {"HTTP-Response-Metadata": metadata}


def _fields_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Map header names to values, collecting repeated headers into lists."""
    grouped: dict[str, list[str]] = {}
    for name, value in message.fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    writers = {
        warc_type: PartWriter(folder, suffix) for warc_type, suffix in SUFFIXES.items()
    }

    def write_record(entry: dict, record: bytes | None) -> dict:
        if record is None:
            return entry
        writer = writers[entry["warc_type"]]
        gzip_member = zlib.compress(record, level, _GZIP_WBITS)
        offset = writer.append(gzip_member)
        return {
            **entry,
            "part": writer.part,
            "offset": offset,
            "length": len(gzip_member),
        }

    for batch in batches:
        for records in bounded_slices(batch["record"]):
            entries = [
                write_record(*derived)
                for raw in records.to_pylist()
                for derived in derive_records(raw)
            ]
            yield _to_record_batch(entries, _INDEX_COLUMNS)
    for warc_type, writer in writers.items():
        if file_name := writer.finish():
            part_summary = {
                "warc_type": warc_type,
                "part": writer.part,
                "file": file_name,
            }
            yield _to_record_batch([part_summary], _INDEX_COLUMNS)


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def decode_record(gzip_member: bytes) -> dict[str, str]:
        record = parse_record(zlib.decompress(gzip_member, _GZIP_WBITS))
        fields = dict(record.fields)
        row = {column: fields.get(name) for name, column in _FIELD_COLUMNS.items()}
        return {**row, "content": record.body.decode()}

    for batch in batches:
        for row_slice in bounded_ranges(batch["length"].to_numpy()):
            yield _to_record_batch(
                list(map(decode_record, read_ranges(folder, batch[row_slice]))),
                _RECORD_COLUMNS,
            )


def _to_record_batch(rows: list[dict], columns: dict[str, str]) -> pa.RecordBatch:
    arrow_types = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema({name: arrow_types[dtype] for name, dtype in columns.items()})
    return pa.RecordBatch.from_pylist(rows, schema)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
