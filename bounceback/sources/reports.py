"""Atomic publishing of a set of result tables."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bounceback.concurrency import map_concurrently
from bounceback.sources import files
from bounceback.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from bounceback.sources.versions import VersionedFolder

_MANIFEST = "manifest.json"

_log = logging.getLogger(__name__)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> None:
    """Write each table to ``<folder>/<name>.<format>``, which must not exist yet."""

    def write_table(name: str) -> None:
        writer = (
            tables[name].write.format(file_format).options(**WRITE_OPTIONS[file_format])
        )
        writer.save(files.join(folder, f"{name}.{file_format}"))

    map_concurrently(_get_session(tables), write_table, tables)


def publish(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Atomically publish ``tables`` as a new version of ``folder``, then read and return them."""
    spark = _get_session(tables)
    manifest = {
        "format": file_format,
        "tables": {name: df.schema.jsonValue() for name, df in tables.items()},
    }
    with VersionedFolder(spark, folder).writing() as version_folder:
        write_tables(tables, version_folder, file_format)
        files.write_text(
            spark, files.join(version_folder, _MANIFEST), json.dumps(manifest)
        )
    _log.info("published %s to %s", ", ".join(tables), version_folder)
    return read_published(spark, folder)


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the latest tables published to ``folder``, keyed by table name."""
    version_folder = VersionedFolder(spark, folder).latest()
    manifest = json.loads(files.read_text(spark, files.join(version_folder, _MANIFEST)))
    file_format = manifest["format"]
    return {
        name: spark.read.load(
            files.join(version_folder, f"{name}.{file_format}"),
            file_format,
            StructType.fromJson(schema),
            **READ_OPTIONS[file_format],
        )
        for name, schema in manifest["tables"].items()
    }


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    if not tables:
        raise ValueError("there are no tables to write")
    return next(iter(tables.values())).sparkSession
