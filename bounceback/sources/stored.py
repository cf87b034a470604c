"""Incrementally written Parquet tables. Writes are idempotent per batch ID.

Batches are periodically compacted into one folder, and those folders are compacted in turn (tiered
compaction). Both the number of folders per read and the number of rewrites per row are therefore
logarithmic in the batch count. A table with a ``lookup_key`` is sorted by that key's hash and
written in small pages, so Parquet can skip the pages that a lookup does not need.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bounceback.operators.skew import skew_aware_join
from bounceback.sources import files
from bounceback.sources.versions import VersionedFolder

COMPACTION_INTERVAL = 8

_BATCH_COL = "_batch"
_DELETED_COL = "_deleted"
_KEY_HASH_COL = "_key_hash"
_PAGE_ROWS = 1000
_RANGE_BITS = 6
_MAX_COVERAGE_FRACTION = 0.9
_MAX_BROADCAST_KEYS = 200_000


class _BatchTable:
    """Base class that manages a table's batch folders and their compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_schema: StructType,
        lookup_key: str | None,
        merge_every: int,
    ):
        self._spark = spark
        self._path = path
        self._stored_schema = StructType(list(stored_schema)).add(
            _KEY_HASH_COL, "integer"
        )
        self._lookup_key = lookup_key
        self._merge_every = merge_every

    def _level(self, level: int) -> VersionedFolder:
        """Return the versioned folder for a compaction level.

        Level 0 holds individual batches. A compacted version takes the ID of its last batch.
        """
        return VersionedFolder(self._spark, files.join(self._path, f"level-{level}"))

    def _unmerged(self, before: int | None = None) -> list[dict[int, str]]:
        """Return, per level, folders that together cover each batch below ``before`` just once."""
        levels = []
        while versions := self._level(len(levels)).versions(before):
            levels.append(versions)
        last_compacted_ids = [*map(max, levels[1:]), -1]
        return [
            {
                batch_id: folder
                for batch_id, folder in versions.items()
                if batch_id > last_id
            }
            for versions, last_id in zip(levels, last_compacted_ids)
        ]

    def _folders(self, before: int | None) -> list[str]:
        """Return the folders covering the batches below ``before``, oldest first."""
        return [
            folder
            for level in self._unmerged(before)[::-1]
            for folder in level.values()
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(*folders)

    def _combine(self, folders: list[str]) -> DataFrame:
        """Combine the rows stored in ``folders`` into one DataFrame."""
        return self._scan(folders)

    def _find(self, keys: DataFrame, before: int | None) -> DataFrame:
        folders = self._folders(before)
        df = self._combine(folders)
        keys = keys.select(self._lookup_key).distinct()
        if not folders:
            return df
        key_hash = F.hash(self._lookup_key)
        hash_ranges = (
            keys.groupBy(F.shiftright(key_hash, 32 - _RANGE_BITS))
            .agg(
                F.min(key_hash).alias("low"),
                F.max(key_hash).alias("high"),
                F.count("*").alias("n"),
            )
            .collect()
        )
        candidates = df
        # Skip the filter if it covers nearly all hashes: it would run per row but prune no pages.
        if sum(r.high - r.low for r in hash_ranges) < _MAX_COVERAGE_FRACTION * 2**32:
            predicates = (
                F.expr(f"{_KEY_HASH_COL} BETWEEN {r.low} AND {r.high}")
                for r in hash_ranges
            )
            candidates = df.where(reduce(or_, predicates, F.lit(False)))
        if sum(r.n for r in hash_ranges) <= _MAX_BROADCAST_KEYS:
            return candidates.join(F.broadcast(keys), self._lookup_key, "left_semi")
        return skew_aware_join(candidates, keys, self._lookup_key, "left_semi")

    def _add(self, batch_id: int, df: DataFrame) -> None:
        self._write(0, batch_id, df)
        for level in count():
            folders = list(self._unmerged()[level].values())
            if len(folders) < self._merge_every:
                return
            self._write(level + 1, batch_id, self._combine(folders).hint("rebalance"))

    def _write(self, level: int, batch_id: int, df: DataFrame) -> None:
        writer = df.drop(_KEY_HASH_COL).write
        if self._lookup_key:
            clustered = df.withColumn(
                _KEY_HASH_COL, F.hash(self._lookup_key)
            ).sortWithinPartitions(_KEY_HASH_COL)
            writer = clustered.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        with self._level(level).writing(batch_id) as folder:
            writer.parquet(folder)


class AppendTable(_BatchTable):
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        lookup_key: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, schema, lookup_key, merge_every)
        self._columns = schema.names

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the stored batch."""
        if batch_id not in self._level(0).versions():
            self._add(batch_id, df.select(*self._columns))
        return self._scan([self._level(0).versions()[batch_id]]).select(*self._columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches below ``before``."""
        return self._combine(self._folders(before)).select(*self._columns)

    def find(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows from ``read`` whose lookup key is in ``keys``."""
        return self._find(keys, before).select(*self._columns)


class KeyedTable(_BatchTable):
    """A table with one row per non-null key that supports upserts and deletes.

    Uses merge-on-read: each batch writes only its changes, which are applied to the oldest folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        lookup_key: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        stored_schema = (
            StructType(list(schema))
            .add(_DELETED_COL, "boolean")
            .add(_BATCH_COL, "long")
        )
        super().__init__(spark, path, stored_schema, lookup_key, merge_every)
        self._columns = schema.names
        self._key = list(key)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._level(0).versions(), default=-1) + 1

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply a batch unless it is already committed. Keys must be unique within the batch."""
        if batch_id < self.next_batch():
            return
        changes = upserts.select(*self._columns, F.lit(False).alias(_DELETED_COL))
        if deletes is not None:
            tombstones = deletes.select(*self._key, F.lit(True).alias(_DELETED_COL))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(
            batch_id, changes.withColumn(_BATCH_COL, F.lit(batch_id).cast("long"))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return self._live(self._combine(self._folders(before)))

    def find(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows from ``read`` whose lookup key (part of the primary key) is in ``keys``."""
        return self._live(self._find(keys, before))

    def changed_keys(self, since: int) -> DataFrame:
        """Return keys upserted or deleted from batch ``since`` on, excluding the initial load."""
        deltas = list(self._level(0).versions().items())[1:]
        return self._scan(
            path for batch_id, path in deltas if batch_id >= since
        ).select(*self._key)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.where(~F.col(_DELETED_COL)).select(*self._columns)

    def _combine(self, folders: list[str]) -> DataFrame:
        base_df = self._scan(folders[:1])
        if len(folders) < 2:
            return base_df
        latest = changes = self._scan(folders[1:])
        if len(folders) > 2:
            # The key determines its hash, but partitioning by both lets Spark push the lookup
            # filter down below the window.
            window = Window.partitionBy(*self._key, _KEY_HASH_COL).orderBy(
                F.desc(_BATCH_COL)
            )
            latest = changes.withColumn("_age", F.row_number().over(window)).where(
                "_age = 1"
            )
        join_keys = [*self._key, _KEY_HASH_COL] if self._lookup_key else self._key
        return latest.drop("_age").unionByName(
            base_df.join(changes, join_keys, "left_anti")
        )
