"""Jobs that load, profile and audit a clinical export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.times import elapsed_hours
from bounceback.operators import profiling
from bounceback.operators.cohort import index_admissions
from bounceback.operators.integrity import AUDITED_COLUMNS, audit_export
from bounceback.sources.reports import publish
from bounceback.sources.tables import read_export, read_table
from bounceback.workspace import resolve_output_folder


def load_clinical_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the six tables of a CSV export to typed Parquet and profile the output."""
    output_folder = resolve_output_folder(spark, output_dir, "clinical-tables")
    tables = read_export(spark, data_dir, keep_extra=True)
    return profiling.profile_columns(publish(tables, output_folder))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank an export's tables and encounter classes by row count."""
    return profiling.profile_export(read_export(spark, data_dir))


def export_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an export's orphaned foreign keys, null or invalid timestamps and duplicate rows."""
    return audit_export(read_export(spark, data_dir, AUDITED_COLUMNS, keep_extra=True))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per encounter class and year in a single pass."""
    return profiling.estimate_patients(read_table(spark, data_dir, "encounters"))


def approx_stay_and_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of stay hours and hours to next admission per encounter class."""
    measures = {
        "stay_hours": elapsed_hours(F.col("start_time"), F.col("stop_time")),
        "gap_hours": elapsed_hours(F.col("stop_time"), F.col("next_admission")),
    }
    admissions = index_admissions(read_table(spark, data_dir, "encounters"))
    return profiling.estimate_percentiles(admissions, "encounterclass", measures)
