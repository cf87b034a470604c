"""Hamming-distance similarity search over 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of ``distance + 1`` segments. If two fingerprints are within the
distance, there is a starting segment from which every chain of ``n`` consecutive segments differs
in at most ``n * distance / (distance + 1)`` bits (Qin and Xiao, "Pigeonring", 2018). A chain of
length one must match exactly, so it serves as the bucket key for candidate generation. Longer
chains prune candidate pairs before the full distance check.

Oversized buckets are split rather than searched. Their members agree on all key bits, so the
principle applies again to a new ring over the remaining bits. This loses no edges and bounds the
work per member, regardless of the size of the corpus or of a near-duplicate cluster.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.components import compute_spanning_edges
from bounceback.llm.frames import salted_join
from bounceback.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from bounceback.llm.tasks import bounded_ranges
from bounceback.workspace import materialize

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_MAX_BROADCAST_BUCKETS = 100_000


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 256
) -> DataFrame:
    """Return edges (``node``, smaller ``root``) connecting fingerprints within ``max_distance``.

    The edges have the same connected components as the full set of matching pairs. ``fingerprint``
    must be unique in ``fingerprints``. Each bucket emits a spanning forest of its matching pairs,
    so there are never more edges than bucket members.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be 0 or more, and max_bucket at least 2 to its power"
        )
    pending = fingerprints.select(
        "fingerprint", F.lit(-1).cast("long").alias("open_bits")
    )
    searchable = []
    while pending is not None:
        small_buckets, pending = _split_by_bucket_size(
            materialize(_assign_buckets(pending, max_distance + 1)), max_bucket
        )
        searchable.append(small_buckets)
    return _search_buckets(reduce(DataFrame.unionByName, searchable), max_distance)


def split_ring_segments(open_bits: np.ndarray, ring_size: int) -> np.ndarray:
    """Split each mask's set bits into ``ring_size`` consecutive, near-equal segment masks."""
    masks, inverse = np.unique(open_bits.view(np.uint64), return_inverse=True)
    rings = [
        [
            bits.sum()
            for bits in np.array_split(_BIT_MASKS[_BIT_MASKS & mask > 0], ring_size)
        ]
        for mask in masks
    ]
    return np.array(rings, np.uint64).reshape(-1, ring_size)[inverse]


def _assign_buckets(pending: DataFrame, ring_size: int) -> DataFrame:
    """Assign each fingerprint to one ``bucket`` per ring segment of its ``open_bits``."""

    def compute_segments(open_bits: pa.Array) -> pa.Array:
        segments = split_ring_segments(open_bits.to_numpy(), ring_size)
        return to_list_array(
            segments.ravel().view(np.int64), np.full(len(segments), ring_size)
        )

    segments = F.posexplode_outer(
        F.arrow_udf(compute_segments, "array<long>")("open_bits")
    )
    remaining_bits = F.col("open_bits").bitwiseXOR(F.col("segment"))
    key = F.col("fingerprint").bitwiseAND(F.bitwise_not(remaining_bits))
    return pending.select(
        "fingerprint", "open_bits", segments.alias("start", "segment")
    ).select(
        F.struct("open_bits", "start", key.alias("key")).alias("bucket"),
        "fingerprint",
        remaining_bits.alias("open_bits"),
    )


def _split_by_bucket_size(
    entries: DataFrame, max_bucket: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries in small buckets and those in oversized ones (None if there are none)."""
    oversized = materialize(
        entries.groupBy("bucket").count().where(F.col("count") > max_bucket)
    )
    if not (n_oversized := oversized.count()):
        return entries, None
    if n_oversized <= _MAX_BROADCAST_BUCKETS:
        with_counts = entries.join(F.broadcast(oversized), "bucket", "left")
    else:
        with_counts = salted_join(entries, oversized, "bucket", "fingerprint", "left")
    return with_counts.where("count IS NULL").drop("count"), with_counts.where(
        "count IS NOT NULL"
    )


def _search_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for row_slice in bounded_ranges(sizes * sizes):
                nodes, roots = compute_spanning_edges(
                    *_find_close_pairs(batch[row_slice], max_distance)
                )
                yield pa.record_batch({"node": nodes, "root": roots})

    return (
        entries.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("bucket.open_bits", "bucket.start", "members")
        .mapInArrow(build_edges, "node long, root long")
    )


def _find_close_pairs(buckets: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Return each bucket's pairs that pass its chain filters and are within ``max_distance``."""
    ring_size = max_distance + 1
    rings = split_ring_segments(buckets["open_bits"].to_numpy(), ring_size)
    segment_order = (
        buckets["start"].to_numpy()[:, None] + np.arange(ring_size)
    ) % ring_size
    chain_masks = np.bitwise_or.accumulate(
        np.take_along_axis(rings, segment_order, axis=1), axis=1
    )

    members = buckets["members"].flatten().to_numpy()
    sizes = pc.list_value_length(buckets["members"]).to_numpy()
    bucket_indices = lengths_to_row_indices(sizes)
    n_following = (
        lengths_to_offsets(sizes)[bucket_indices + 1] - np.arange(len(members)) - 1
    )
    active, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        left = active = active[n_following[active] >= offset]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        for length in range(2, ring_size):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[bucket_indices[left], length - 1]
            )
            is_viable = chain_distance <= length * max_distance // ring_size
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.stack([members[left], members[left + offset]]))
    return np.hstack(pairs)
