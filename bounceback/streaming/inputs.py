"""Streaming sources: files arriving in a landing folder, or a replay of a stored table.

Spark would read missing or differently named columns as nulls. To avoid this, file streams emit
only file paths, and each micro-batch reads those files the same way as the batch jobs.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.sources.schemas import TABLES
from bounceback.sources.tables import (
    conform_to_schema,
    find_table,
    read_part_files,
    read_table,
)
from bounceback.sources.versions import VersionedFolder

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_MIN_ROWS_PER_FILE = 50_000
_FILE_METADATA_COLS = ["_landing", "_file"]


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the paths of Parquet files for ``table`` as they arrive in ``landing_dir``."""
    reader = spark.readStream.schema(TABLES[table].schema).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return stream.select(F.lit(landing_dir), "_metadata.file_path").toDF(
        *_FILE_METADATA_COLS
    )


def load_validated_batch(
    batch_df: DataFrame, table: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Load a micro-batch of ``read_stream`` paths or plain rows, using the schema of ``table``.

    Raises if a required column, or one listed in ``needs``, is missing.
    """
    if batch_df.columns != _FILE_METADATA_COLS:
        return conform_to_schema(batch_df, table, needs)
    file_metadata = batch_df.distinct().collect()
    if not file_metadata:
        return batch_df.sparkSession.read.schema(TABLES[table].schema).parquet()
    paths = sorted(unquote(path) for _, path in file_metadata)
    return read_part_files(
        batch_df.sparkSession, file_metadata[0][0], paths, table, needs
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    parts_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches for a backfill.

    A table with enough Parquet part files is streamed in place. Otherwise it is first staged in
    ``parts_dir``, because a file cannot be split across batches. A resumed backfill reuses that
    copy.
    """
    df = read_table(spark, data_dir, table)
    path, file_format = find_table(spark, data_dir, table)
    staging_folder = VersionedFolder(spark, parts_dir)
    if (
        staging_folder.versions()
        or file_format != "parquet"
        or len(df.inputFiles()) < num_batches
    ):
        path = _write_replay_parts(df, staging_folder, num_batches)
    part_files = spark.read.schema(df.schema).parquet(path).inputFiles()
    return read_stream(spark, path, table, max(1, len(part_files) // num_batches))


def _write_replay_parts(
    df: DataFrame, folder: VersionedFolder, num_batches: int
) -> str:
    if not folder.versions():
        rows_per_batch = math.ceil(df.count() / num_batches)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        rows_per_file = min(
            rows_per_batch, max(rows_per_batch // parallelism, _MIN_ROWS_PER_FILE)
        )
        with folder.writing() as path:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return folder.latest()
