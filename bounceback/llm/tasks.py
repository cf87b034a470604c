"""Helpers for running NumPy and Arrow text processing in Spark tasks with bounded memory."""

import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickleByValue:
    """Wrapper that unpickles as ``value``; a plain broadcast would pickle classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a bounded-size ``model``. Workers reuse their copy and any cache across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def bounded_ranges(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows with the given byte ``sizes`` into ranges of up to ``slice_bytes`` plus one row."""
    padded_sizes = sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES
    slice_ids = (np.cumsum(padded_sizes) - padded_sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def bounded_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array on row boundaries into slices of about ``slice_bytes``."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return (values[row_range] for row_range in bounded_ranges(sizes, slice_bytes))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to bounded slices of sanitized text, returning a column of ``return_type``.

    Each Python worker has its own copy of ``func``, so it can safely keep a cache.
    """
    broadcast_func = broadcast_model(func)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, bounded_slices(batch, slice_bytes))

    return F.arrow_udf(map_slices, return_type)(sanitize_text(text))
