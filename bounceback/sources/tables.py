"""Read a folder of clinical tables into typed DataFrames."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampType

from bounceback.concurrency import map_concurrently
from bounceback.functions.text import null_if_missing
from bounceback.functions.times import parse_naive_timestamp, to_utc_timestamp_ntz
from bounceback.sources import files
from bounceback.sources.csv_files import read_csv
from bounceback.sources.formats import READ_OPTIONS
from bounceback.sources.schemas import EXPORT_TABLES, TABLES, TEXT, TIME
from bounceback.sources.versions import VersionedFolder

_FORMAT_BY_SUFFIX = {
    "parquet": "parquet",
    "orc": "orc",
    "csv": "csv",
    "csv.gz": "csv",
    "json": "json",
}

# Maps each table name to the otherwise optional columns that a job requires.
RequiredColumns = Mapping[str, Sequence[str]] | None


class ClinicalTables(NamedTuple):
    """The five tables that the model features are derived from."""

    patients: DataFrame
    encounters: DataFrame
    conditions: DataFrame
    medications: DataFrame
    procedure_records: DataFrame

    @classmethod
    def among(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Select the five tables from a full export, dropping undeclared columns."""
        return cls(*(conform_to_schema(tables[name], name) for name in cls._fields))


def find_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Return the path and format of the file or part-file folder named ``<name>.<format>``.

    If ``folder`` is a versioned folder of published tables, its latest version is searched.
    """
    versioned_folder = VersionedFolder(spark, folder)
    if versioned_folder.versions():
        folder = versioned_folder.latest()
    for stem in (name, *TABLES[name].other_names):
        for suffix, file_format in _FORMAT_BY_SUFFIX.items():
            path = files.join(folder, f"{stem}.{suffix}")
            if files.exists(spark, path):
                return path, file_format
    expected = ", ".join(f"{name}.{suffix}" for suffix in _FORMAT_BY_SUFFIX)
    raise FileNotFoundError(
        f"table {name} is missing from {folder}: expected one of {expected}"
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    needs: Sequence[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Read a table and conform it to its declared schema, regardless of format or column order.

    Raises immediately if the table, a required column or a column in ``needs`` is missing. Missing
    optional columns are omitted rather than filled in. Undeclared columns are dropped unless
    ``keep_extra`` is set. A malformed timestamp or number fails the job that reads it. In CSV,
    missing-value markers such as ``NA`` become null.
    """
    path, file_format = find_table(spark, folder, name)
    if file_format == "csv":
        raw_df = read_csv(spark, path)
        df = raw_df.select(
            [null_if_missing(_quoted_column(c)).alias(c) for c in raw_df.columns]
        )
    else:
        df = spark.read.load(path, file_format, **READ_OPTIONS[file_format])
    return conform_to_schema(df, name, needs, keep_extra)


def read_part_files(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    name: str,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Read the given Parquet files under ``folder`` as one table, validating each file's schema."""

    def read_parquet(*file_paths: str) -> DataFrame:
        return spark.read.option("basePath", folder).parquet(
            *map(files.as_pattern, file_paths)
        )

    parts_by_schema = defaultdict(list)
    for path, part_df in map_concurrently(spark, read_parquet, paths).items():
        parts_by_schema[part_df.schema.json()].append((path, part_df))
    tables = []
    for (first_path, part_df), *others in parts_by_schema.values():
        df = (
            read_parquet(first_path, *(path for path, _ in others))
            if others
            else part_df
        )
        try:
            tables.append(conform_to_schema(df, name, needs))
        except ValueError as error:
            raise ValueError(f"{first_path}: {error}") from None
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def read_clinical_tables(
    spark: SparkSession, folder: str, needs: RequiredColumns = None
) -> ClinicalTables:
    """Read the input tables for the model features."""
    return ClinicalTables(**_read_tables(spark, folder, ClinicalTables._fields, needs))


def read_export(
    spark: SparkSession,
    folder: str,
    needs: RequiredColumns = None,
    keep_extra: bool = False,
) -> dict[str, DataFrame]:
    """Read all six tables of a clinical export, keyed by name."""
    return _read_tables(spark, folder, EXPORT_TABLES, needs, keep_extra)


def conform_to_schema(
    df: DataFrame, name: str, needs: Sequence[str] = (), keep_extra: bool = False
) -> DataFrame:
    """Select a table's declared columns from ``df`` by header and cast them to their types."""
    spec = TABLES[name]
    fields_by_name = {field.name.lower(): field for field in df.schema}
    source_fields = {
        column: source
        for column in spec.columns
        if (
            source := fields_by_name.get(column)
            or fields_by_name.get(spec.aliases.get(column))
        )
    }
    missing = [
        column for column in (*spec.required, *needs) if column not in source_fields
    ]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    declared_cols = [
        _cast_column(source, spec.columns[column], name).alias(column)
        for column, source in source_fields.items()
    ]
    extra_cols = [
        _quoted_column(field.name)
        for field in df.schema
        if field not in source_fields.values()
    ]
    return df.select(declared_cols + extra_cols if keep_extra else declared_cols)


def _read_tables(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    needs: RequiredColumns,
    keep_extra: bool = False,
) -> dict[str, DataFrame]:
    def read(name: str) -> DataFrame:
        return read_table(spark, folder, name, (needs or {}).get(name, ()), keep_extra)

    return map_concurrently(spark, read, names)


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _cast_column(source: StructField, target_type: DataType, table: str) -> Column:
    column = _quoted_column(source.name)
    if source.dataType == target_type:
        return column
    if (source.dataType, target_type) == (TimestampType(), TIME):
        return to_utc_timestamp_ntz(column)
    if (source.dataType, target_type) != (TEXT, TIME):
        return column.cast(target_type)
    error_message = F.concat(
        F.lit(f"malformed time in {table}.{source.name}: "), column
    )
    return F.when(
        column.isNotNull(),
        F.nvl(parse_naive_timestamp(column), F.raise_error(error_message)),
    )
