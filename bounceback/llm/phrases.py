"""Scalable phrase (n-gram) counting using 64-bit hash keys.

A word's key is its Spark ``xxhash64``. A longer phrase's key combines the keys of its ``context``
(all but the last word) and its ``suffix`` (all but the first).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    lookup_indices,
)
from bounceback.llm.tasks import (
    bounded_ranges,
    bounded_slices,
    broadcast_model,
    sanitize_text,
)

_SPARK_HASH_SEED = 42
_TOKENS_PER_BUCKET = 2**21
_WEIGHTS_PER_BUCKET = 2**19
_KEYS_PER_RUN = 2**12
_KEYS_PER_SLOT = 4
_MAX_SLOT_BITS = 22
_BIT_SHIFTS = (0, 6, 12)


class KeyBloomFilter(NamedTuple):
    """A Bloom filter of at most 32 MiB. Only an optimization: if saturated, it passes every key."""

    slots: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a filter from the ``key`` column of a materialized DataFrame."""
        slot_bits = min(
            max((df.count() // _KEYS_PER_SLOT).bit_length(), 1), _MAX_SLOT_BITS
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        slot_masks = (
            df.groupBy(F.shiftrightunsigned("key", 64 - slot_bits).alias("slot"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("marks"))
            .toArrow()
        )
        slots = np.zeros(2**slot_bits, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["marks"].to_numpy()
        return cls(slots, 64 - slot_bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with possible false positives but no false negatives."""
        masks = self.slots[(keys.view(np.uint64) >> self.shift).view(np.int64)]
        matches = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            matches &= masks >> ((keys >> shift) & 63)
        return matches.astype(bool)


def compute_word_keys(words: pa.Array) -> np.ndarray:
    """Return the hash key of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = [xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED) for word in word_bytes]
    return np.array(digests, np.uint64).view(np.int64)


def compute_phrase_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the hash key of each phrase of two or more words."""
    hashes = contexts.view(np.uint64) * 0x9E3779B97F4A7C15
    hashes += suffixes.view(np.uint64)
    hashes ^= hashes >> 32
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 29
    return hashes.view(np.int64)


def count_phrases(
    docs: DataFrame,
    extract_phrases: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_tokens: int,
    min_count: int,
    slice_bytes: int,
) -> DataFrame:
    """Return ``key``, ``context``, ``suffix`` and ``count`` of phrases with ``count >= min_count``.

    ``extract_phrases`` returns the contexts and suffixes in a slice of texts. Most phrases occur
    once, so they are shuffled as arrays rather than rows. The bucket count grows with ``n_tokens``.
    """
    n_buckets = (
        n_tokens // _TOKENS_PER_BUCKET
        + docs.sparkSession.sparkContext.defaultParallelism
    )
    broadcast_extractor = broadcast_model(extract_phrases)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in bounded_slices(batch["text"], slice_bytes):
                contexts, suffixes = broadcast_extractor.value(texts)
                partial_counts = _aggregate_phrase_counts(
                    contexts, suffixes, np.ones(len(contexts), np.int32)
                )
                bucket_ids = _assign_buckets(partial_counts.pop("key"), n_buckets)
                unique_buckets, sizes = np.unique(
                    bucket_ids.astype(np.int32), return_counts=True
                )
                list_columns = {
                    name: to_list_array(values, sizes)
                    for name, values in partial_counts.items()
                }
                yield pa.record_batch({"bucket": unique_buckets, **list_columns})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            contexts, suffixes, counts = (
                np.concatenate([batch[name].flatten().to_numpy() for batch in buffered])
                for name in ("context", "suffix", "count")
            )
            totals = _aggregate_phrase_counts(
                contexts, suffixes, counts.astype(np.int64)
            )
            yield pa.record_batch(totals).filter(totals["count"] >= min_count)

    return (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(
            compute_partial_counts,
            "bucket int, context array<long>, suffix array<long>, count array<int>",
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(merge_counts, "key long, context long, suffix long, count long")
    )


def sum_weights(keys_by_row: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum ``lift`` and ``depth`` per ``row`` over its ``keys`` that have a match in ``weights``.

    Both inputs must be materialized. Keys are shuffled as arrays rather than rows to the bucket
    holding their weights, and only sums are shuffled back. To handle skew from hot keys, each
    bucket is salted across a number of tasks proportional to its key count.
    """
    spark = keys_by_row.sparkSession
    n_buckets = (
        weights.count() // _WEIGHTS_PER_BUCKET + spark.sparkContext.defaultParallelism
    )

    def iter_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            lengths = batch["keys"].value_lengths().to_numpy().astype(np.int64)
            for row_slice in bounded_ranges(8 * lengths):
                rows = batch["row"][row_slice]
                keys = batch["keys"][row_slice].flatten()
                yield rows.to_numpy(), lengths[row_slice], keys.to_numpy()

    def count_keys_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_counts = np.zeros(n_buckets, np.int64)
        for _, _, keys in iter_slices(batches):
            key_counts += np.bincount(
                _assign_buckets(keys, n_buckets), minlength=n_buckets
            )
        yield pa.record_batch({"bucket": np.arange(n_buckets), "load": key_counts})

    bucket_sizes = (
        keys_by_row.mapInArrow(count_keys_per_bucket, "bucket long, load long")
        .groupBy("bucket")
        .sum("load")
    )
    task_counts = np.zeros(n_buckets, np.int64)
    for bucket_id, n_keys in bucket_sizes.collect():
        task_counts[bucket_id] = -(-n_keys // _TOKENS_PER_BUCKET)
    task_offsets = lengths_to_offsets(task_counts)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lengths, keys in iter_slices(batches):
            rows = np.repeat(rows, lengths)
            bucket_ids = _assign_buckets(keys, n_buckets)
            salts = (
                rows + _get_positions_within_rows(lengths) // _KEYS_PER_RUN
            ) % task_counts[bucket_ids]
            yield _group_by_task(
                task_offsets[bucket_ids] + salts, row=rows, wanted=keys
            )

    def replicate_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids = _assign_buckets(batch["key"].to_numpy(), n_buckets)
            indices = lengths_to_row_indices(task_counts[bucket_ids])
            replicas = {
                name: batch[name].to_numpy()[indices] for name in batch.schema.names
            }
            yield _group_by_task(
                task_offsets[bucket_ids[indices]]
                + _get_positions_within_rows(task_counts[bucket_ids]),
                **replicas,
            )

    def sum_matched_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            rows, lookup_keys, keys, lifts, depths = (
                np.concatenate([batch[name].flatten().to_numpy() for batch in buffered])
                for name in ("row", "wanted", "key", "lift", "depth")
            )
            buffered.clear()
            indices = lookup_indices(lookup_keys, keys)
            rows = rows[indices >= 0]
            indices = indices[indices >= 0]
            starts = np.flatnonzero(np.diff(rows, prepend=~rows[:1]))
            lift = np.add.reduceat(lifts[indices], starts)
            depth = np.add.reduceat(depths[indices], starts, dtype=np.int64)
            yield pa.record_batch({"row": rows[starts], "lift": lift, "depth": depth})

    replicated_weights = weights.select("key", "lift", "depth").mapInArrow(
        replicate_weights,
        "task int, key array<long>, lift array<double>, depth array<byte>",
    )
    return (
        keys_by_row.mapInArrow(
            partition_keys, "task int, row array<long>, wanted array<long>"
        )
        .unionByName(replicated_weights, allowMissingColumns=True)
        .repartitionById(max(int(task_counts.sum()), 1), "task")
        .mapInArrow(sum_matched_weights, "row long, lift double, depth long")
        .groupBy("row")
        .agg(F.sum("lift").alias("lift"), F.sum("depth").alias("depth"))
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition keys into equal-width buckets, numbered in key order."""
    return ((keys >> 32) + 2**31) * n_buckets >> 32


def _get_positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element within its row."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def _group_by_task(task_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per task, collecting each column's values into a list."""
    order = np.argsort(task_ids, kind="stable")
    unique_tasks, sizes = np.unique(task_ids.astype(np.int32), return_counts=True)
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch({"task": unique_tasks, **list_columns})


def _aggregate_phrase_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict:
    """Return the distinct phrases with their summed counts, sorted by key."""
    keys = compute_phrase_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    unique_indices = order[starts]
    return {
        "key": keys[starts],
        "context": contexts[unique_indices],
        "suffix": suffixes[unique_indices],
        "count": np.add.reduceat(counts[order], starts, dtype=counts.dtype),
    }
