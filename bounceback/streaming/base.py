"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bounceback.sources import files
from bounceback.sources.stored import AppendTable, KeyedTable
from bounceback.streaming.inputs import load_validated_batch
from bounceback.workspace import make_temp_path

_BACKFILL_CHECKPOINT = "backfill_checkpoint"
_BACKFILL_FINISHED = "backfill_finished"
_LIVE_CHECKPOINT = "checkpoint"

# A checkpoint is tied to one source, so the live stream's batch IDs restart at 0. This offset is
# added to them so that they are stored after any backfill batches.
_FIRST_LIVE_BATCH = 1_000_000


class StaticLookupTable:
    """A static table for stream enrichment, materialized once on the first lookup."""

    def __init__(self, build: Callable[[], DataFrame], key: str):
        self._build = build
        self._key = key

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``."""
        return self._stored.find(keys)

    @cached_property
    def _stored(self) -> AppendTable:
        df = self._build()
        spark = df.sparkSession
        table = AppendTable(spark, make_temp_path(spark), df.schema, self._key)
        table.append(0, df)
        return table


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under one folder.

    Spark replays an interrupted micro-batch with the same rows and batch ID, and the stored tables
    skip IDs that are already committed. A restart therefore neither loses nor duplicates rows. No
    job sets a watermark, since clinical records can be arbitrarily late. A batch that is missing a
    required column, or one listed in ``needs``, fails before anything is written or committed.
    """

    source_table: ClassVar[str]
    needs: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns of a micro-batch that the job processes."""
        return df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def backfill(self, stream: DataFrame) -> DataFrame:
        """Run or resume a backfill of historical records before going live; return the result."""
        if self._has(_LIVE_CHECKPOINT):
            raise RuntimeError(
                f"{self.folder} is already live and cannot be back-filled"
            )
        self._run(
            stream, _BACKFILL_CHECKPOINT, first_batch=0, every=None
        ).awaitTermination()
        if not self._has(_BACKFILL_FINISHED):
            files.write_text(self.spark, self._path(_BACKFILL_FINISHED), "")
        return self.result()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'5 minutes'``, or ``availableNow``."""
        if self._has(_BACKFILL_CHECKPOINT) and not self._has(_BACKFILL_FINISHED):
            raise RuntimeError(
                f"finish the back-fill of {self.folder} before going live"
            )
        return self._run(stream, _LIVE_CHECKPOINT, _FIRST_LIVE_BATCH, every)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all records that have arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run(
        self, stream: DataFrame, checkpoint: str, first_batch: int, every: str | None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            validated_df = load_validated_batch(batch_df, self.source_table, self.needs)
            self.absorb(self.prepare(validated_df), first_batch + batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self._path(checkpoint))
            .trigger(**trigger)
            .start()
        )

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def _append_table(
        self, name: str, ddl: str, lookup_key: str | None = None
    ) -> AppendTable:
        return AppendTable(
            self.spark, self._path(name), StructType.fromDDL(ddl), lookup_key
        )

    def _keyed_table(
        self, name: str, ddl: str, *key: str, lookup_key: str | None = None
    ) -> KeyedTable:
        schema = StructType.fromDDL(ddl)
        return KeyedTable(self.spark, self._path(name), schema, key, lookup_key)
