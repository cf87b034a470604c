"""On-disk storage for token ids, compressed per document with a shared dictionary.

The dictionary is trained on the corpus so that short documents compress well, and per-document
frames allow random access without decompressing adjacent documents. A store contains:

- ``frames/part-*.zst``: one zstandard frame per document, in ascending ``doc_id`` order. A frame
  holds the ids as little-endian uint16, or uint32 if they do not fit in 16 bits.
- ``dictionary.zdict``: the dictionary. Use ``zstd -d -D dictionary.zdict`` to decompress a part.
- ``index``: Parquet rows with the offset and length of each frame, plus a summary row per part.
- ``manifest.json``: the dictionary and tokenizer SHA-256 hashes, the id dtype and the end token id.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.llm.part_files import PartWriter, read_ranges, add_file_names
from bounceback.llm.pieces import PieceCache, load_tokenizer
from bounceback.llm.ragged import to_list_array, lengths_to_offsets
from bounceback.llm.tasks import bounded_ranges, broadcast_model, sanitize_text
from bounceback.sources import files
from bounceback.sources.versions import VersionedFolder

_SAMPLE_SLICE_BYTES = 2048
_PIECES_PER_CALL = 256
_INDEX_SCHEMA = "doc_id long, part long, offset long, length long, first long, n_tokens long, file string"
_INDEX_NUMERIC_COLUMNS = ("doc_id", "part", "offset", "length", "first", "n_tokens")


class _Serializer:
    """Serializes each text to a token id array terminated by ``end_id``."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.end_id = end_id
        self.id_type = (
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._cache = PieceCache(self._encode_pieces)

    def serialize(self, texts: pa.Array) -> list[np.ndarray]:
        ids, lengths = self._cache.encode(texts)
        terminated_ids = np.insert(
            ids, lengths_to_offsets(lengths)[1:], self.end_id
        ).astype(self.id_type)
        return [
            terminated_ids[start:stop]
            for start, stop in pairwise(lengths_to_offsets(lengths + 1))
        ]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ids.itemsize
            )
            packed = ids.tobytes()
            yield from [
                packed[start:stop] for start, stop in pairwise(offsets.tolist())
            ]


@dataclass(frozen=True)
class TokenStore:
    """A committed version of a token store."""

    spark: SparkSession
    path: str
    manifest: dict
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the latest version in ``folder``. Raises ValueError on a dictionary hash mismatch."""
        path = VersionedFolder(spark, folder).latest()
        manifest = json.loads(files.read_text(spark, files.join(path, "manifest.json")))
        dictionary = files.read_bytes(spark, files.join(path, "dictionary.zdict"))
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {path} does not have the hash in the manifest"
            )
        return cls(spark, path, manifest, dictionary)

    def index(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and frame location."""
        raw_index = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            files.join(self.path, "index")
        )
        part_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts = raw_index.where(F.col("file").isNotNull()).select(
            "part", part_offset.alias("before")
        )
        start = (F.col("before") + F.col("first")).alias("start")
        entries = add_file_names(raw_index, ["part"]).join(F.broadcast(parts), "part")
        return entries.select("doc_id", start, "n_tokens", "file", "offset", "length")

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids``, optionally filtering the index by ``predicate``.

        Only matching frames are fetched. ``ids_crc32`` is the CRC-32 of the decompressed ids as
        little-endian 32-bit integers, so stores can be compared regardless of their id dtype.
        """
        folder = files.uri(self.spark, files.join(self.path, "frames"))
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]
        entries = self.index() if predicate is None else self.index().where(predicate)
        return entries.mapInArrow(
            lambda batches: _read_token_batches(batches, folder, dictionary, id_type),
            "doc_id long, start long, ids array<int>, ids_crc32 long",
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 110 * 1024,
    sample_bytes: int = 2000 * _SAMPLE_SLICE_BYTES,
    level: int = 3,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and commit the ids as a new store version.

    The dictionary is trained on the token ids of at most ``sample_bytes`` bytes of text. Each text
    is split into consecutive 2 KiB slices, which are sampled uniformly by hash. If there are too
    few samples to train on, the dictionary is empty and frames can be decompressed without it.

    A null or empty text is stored as just ``end_id``. Duplicate rows are kept. Rows are sorted by
    ``doc_id`` (nulls first), with ties broken by a hash of the text. Empty input produces an empty
    store. Other input columns are ignored.
    """
    spark = docs.sparkSession
    serializer = _Serializer(tokenizer_file, end_id)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    serializer_bc = broadcast_model(serializer)
    samples = serializer.serialize(_sample_text_slices(texts, sample_bytes))
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(
            serializer.tokenizer.to_str().encode()
        ).hexdigest(),
        "id_type": serializer.id_type,
        "end_id": end_id,
    }

    sort_keys = ["doc_id", F.xxhash64("text")]
    with VersionedFolder(spark, folder).writing() as path:
        frames_uri = files.uri(spark, files.join(path, "frames"))
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        ).mapInArrow(
            lambda batches: _write_token_batches(
                batches, frames_uri, serializer_bc.value, dictionary, level
            ),
            _INDEX_SCHEMA,
        ).write.parquet(
            files.join(path, "index")
        )
        files.write_bytes(spark, files.join(path, "dictionary.zdict"), dictionary)
        files.write_text(
            spark, files.join(path, "manifest.json"), json.dumps(manifest, indent=2)
        )
    return TokenStore.open(spark, folder)


def _sample_text_slices(texts: DataFrame, max_bytes: int) -> pa.Array:
    """Uniformly sample up to ``max_bytes`` of text slices, counting duplicate texts once."""
    max_slices = max_bytes // _SAMPLE_SLICE_BYTES
    # Each text has at least one slice, so downsampling by row count leaves enough candidates.
    sample_modulus = max(texts.count() // max(max_slices, 1), 1)
    last_position = F.greatest(F.octet_length("text"), F.lit(1))
    starts = F.sequence(F.lit(1), last_position, F.lit(_SAMPLE_SLICE_BYTES))
    slice_hash = F.xxhash64("text_hash", "start")
    content = F.substring("text", F.col("start"), _SAMPLE_SLICE_BYTES)
    sample_df = (
        texts.select(
            F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash")
        )
        .withColumn("start", F.explode(starts))
        .where(F.pmod(slice_hash, F.lit(sample_modulus)) == 0)
        .select(slice_hash.alias("ticket"), content.alias("content"))
        .distinct()
        .orderBy("ticket", "content")
        .limit(max_slices)
    )
    # Slice boundaries may split a multi-byte character.
    slices = sample_df.toArrow()["content"].to_pylist()
    return pa.array(
        [raw_slice.decode(errors="ignore") for raw_slice in slices], pa.string()
    )


def _train_dictionary(samples: list[np.ndarray], size: int, level: int) -> bytes:
    contents = [sample.tobytes() for sample in samples]
    try:
        return zstandard.train_dictionary(
            size, contents, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError as error:
        if "Src size is incorrect" not in str(error):
            raise
        return b""


def _write_token_batches(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    serializer: _Serializer,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    schema = pa.schema(
        {**dict.fromkeys(_INDEX_NUMERIC_COLUMNS, pa.int64()), "file": pa.string()}
    )
    writer = PartWriter(folder, ".zst")
    tokens_written = 0
    for batch in batches:
        for row_slice in bounded_ranges(pc.binary_length(batch["text"]).to_numpy()):
            entries = []
            serialized = serializer.serialize(batch["text"][row_slice])
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), serialized, strict=True
            ):
                frame = compressor.compress(ids.tobytes())
                values = (
                    doc_id,
                    writer.part,
                    writer.append(frame),
                    len(frame),
                    tokens_written,
                    len(ids),
                )
                entries.append(dict(zip(_INDEX_NUMERIC_COLUMNS, values, strict=True)))
                tokens_written += len(ids)
            yield pa.RecordBatch.from_pylist(entries, schema)
    if file_name := writer.finish():
        part_summary = {
            "part": writer.part,
            "n_tokens": tokens_written,
            "file": file_name,
        }
        yield pa.RecordBatch.from_pylist([part_summary], schema)


def _read_token_batches(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for row_slice in bounded_ranges(batch["n_tokens"].to_numpy()):
            entries = batch[row_slice]
            documents = [
                np.frombuffer(decompressor.decompress(frame), id_type).astype("<i4")
                for frame in read_ranges(folder, entries)
            ]
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "ids": to_list_array(
                        np.concatenate(documents), np.array(list(map(len, documents)))
                    ),
                    "ids_crc32": pa.array(map(zlib.crc32, documents), pa.int64()),
                }
            )
