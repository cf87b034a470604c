"""Jobs that report readmission rates."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators import rates
from bounceback.sources.tables import read_table


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate across all index admissions."""
    return rates.summarize_readmissions(read_table(spark, data_dir, "encounters"))


def readmission_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per encounter class for windows from 7 to 90 days."""
    return rates.compute_rate_by_window(read_table(spark, data_dir, "encounters"))


def monthly_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly readmission rate and the pooled trailing 12-month rate."""
    return rates.compute_rate_by_month(read_table(spark, data_dir, "encounters"))


def readmission_rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates over a cube of gender, race and ethnicity to show disparities."""
    return rates.compute_rate_by_demographics(
        read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "patients"),
    )


def readmission_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission risk ratio for each high-risk condition known at admission."""
    return rates.compute_rate_by_condition(
        read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "conditions"),
    )


def organization_observed_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's observed-to-expected readmission ratio, adjusted for case mix."""
    return rates.compute_observed_vs_expected(
        read_table(spark, data_dir, "encounters", needs=["organization"]),
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "conditions"),
    )


def top_readmitted_patients(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` patients by readmission count as candidates for care management."""
    return rates.find_most_readmitted_patients(
        read_table(spark, data_dir, "encounters"), k
    )
