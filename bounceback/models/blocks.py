"""Cache training data as blocks of arrays for iterative model fitting."""

import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

_BLOCK_ROWS = 50_000

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


@contextmanager
def cached_blocks(
    rows: DataFrame, pack: Callable[[list[np.ndarray]], object]
) -> Iterator[RDD]:
    """Split ``rows`` into blocks, apply ``pack`` to each block's columns and yield the cached RDD.

    The RDD is unpersisted when the context exits.
    """

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        return pa.record_batch({"block": [pickle.dumps(pack(columns))]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= _BLOCK_ROWS:
                yield serialize_block(buffer)
                buffer, n_rows = [], 0
        if n_rows:
            yield serialize_block(buffer)

    blocks = rows.mapInArrow(build_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over(blocks: RDD, measure: Callable[[object], np.ndarray]) -> np.ndarray:
    """Apply ``measure`` to each block and sum the results. Each task returns one partial sum."""
    return blocks.map(measure).reduce(add)
