"""Near-duplicate detection using connected components of similar SimHash fingerprints.

Texts are read once. Fingerprints are deduplicated before the similarity search, so any number of
exact duplicates becomes a single graph node.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.components import connected_components
from bounceback.llm.frames import (
    row_identity,
    salted_join,
    materialize_with_row_keys,
    unique_column_name,
)
from bounceback.llm.pigeonring import find_near_duplicate_edges
from bounceback.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    split_words,
)
from bounceback.llm.tasks import map_texts
from bounceback.workspace import materialize

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the row's group).

    Fingerprints within Hamming distance ``max_distance`` are linked. ``max_bucket_size`` tunes the
    search without affecting the result. Returns one row per input row, including duplicates; texts
    without words form one group. Rows with null ids are linked normally, and a group with only
    null ids has a null ``component_id``. Other input columns are ignored.
    """
    doc_fingerprints, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket_size
    )
    component_ids = groups.groupBy("root").agg(
        F.min("first.identity.doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        groups.select("fingerprint", "root"), component_ids, "root", "fingerprint"
    )
    doc_components = salted_join(
        doc_fingerprints, component_lookup, "fingerprint", "row"
    )
    return doc_components.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties on id are broken by text hash. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    _, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket_size
    )
    join_key = unique_column_name()
    representatives = materialize(
        groups.groupBy("root").agg(F.min("first")["identity"].alias(join_key))
    )
    distinct_docs = docs.withColumn(join_key, row_identity()).dropDuplicates([join_key])
    return distinct_docs.join(representatives, join_key, "left_semi").drop(join_key)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` row and component ``root``."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_with_row_keys(
        docs.select(row_identity().alias("identity"), fingerprint_col)
    )
    sort_key = F.struct(F.col("identity.doc_id").isNull().alias("lacks_id"), "identity")
    groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(groups, max_distance, max_bucket_size)
    )
    with_roots = groups.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return doc_fingerprints, materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, n_shingles = _hash_shingles(texts, shingle_words)
    bin_offsets = lengths_to_row_indices(n_shingles) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the shingle count per text.

    All words are joined with single spaces so that each shingle is a slice of one byte buffer.
    """
    words, n_words = split_words(pc.ascii_lower(texts))
    all_words = to_list_array(words.cast(pa.binary()), np.array([len(words)]))
    buffer = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    row_indices = lengths_to_row_indices(n_shingles)
    first_word_indices = (
        np.arange(len(row_indices))
        + (lengths_to_offsets(n_words) - lengths_to_offsets(n_shingles))[row_indices]
    )
    starts = word_starts[first_word_indices]
    stops = word_starts[first_word_indices + widths[row_indices]] - 1
    hashes = [
        xxhash.xxh64_intdigest(buffer[start:stop], HASH_SEED)
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return np.array(hashes, np.uint64), n_shingles
