"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bounceback.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_ROWS = 10_000

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    The setting is optional only in local mode, where all executors share one disk.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            folder = "file://" + tempfile.mkdtemp(prefix="bounceback-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given, otherwise a unique output path in the shared folder."""
    return folder or files.join(
        get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def make_temp_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder for data needed until the application ends."""
    return files.join(
        files.create_temp_folder(spark, get_shared_folder(spark)), "content"
    )


def materialize(frame: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``frame`` to temporary Parquet files and read it back, using ``schema`` if given."""
    temp_path = make_temp_path(frame.sparkSession)
    frame.write.parquet(temp_path)
    return frame.sparkSession.read.schema(schema or frame.schema).parquet(temp_path)


def materialize_apart(frame: DataFrame, column: str) -> DataFrame:
    """Materialize ``frame`` partitioned by ``column`` to enable partition pruning."""
    temp_path = make_temp_path(frame.sparkSession)
    frame.write.partitionBy(column).parquet(temp_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(temp_path)


def materialize_lookup(frame: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialize a lookup table that is usually small but has no guaranteed size limit.

    Tables of up to ``max_rows`` rows are inlined in the query plan; larger ones are read from
    temporary storage. Either way Spark knows the actual size and broadcasts only if it fits.
    """
    materialized_df = materialize(frame)
    head = materialized_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialized_df
    return frame.sparkSession.createDataFrame(head, frame.schema)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that needs no Python worker."""
    fields = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(fields.names)
    }
    return spark.createDataFrame(pa.table(columns), fields)
