"""Data quality checks for export defects that silently distort labels and features."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.rows import stack_rows
from bounceback.operators.features import CATEGORICAL_FEATURES
from bounceback.operators.skew import skew_aware_join

_RECORD_TABLES = ("conditions", "medications", "procedure_records", "observations")
_PERIOD_TABLES = ("encounters", "conditions", "medications")
_ALL_ROWS = "all_rows"

# Optional columns used by the checks.
AUDITED_COLUMNS = {
    "conditions": ("encounter", "stop_time"),
    "medications": ("encounter", "start_time", "stop_time"),
    "procedure_records": ("patient",),
    "observations": ("patient", "encounter"),
}


def audit_export(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks and return ``failed_rows`` and ``total_rows`` per table and check."""
    patients = tables["patients"]
    encounters = tables["encounters"]
    record_tables = {name: tables[name] for name in _RECORD_TABLES}
    results = [
        *(_run_row_checks(name, df) for name, df in tables.items()),
        *(_check_duplicates(name, df) for name, df in record_tables.items()),
        _check_foreign_key(
            {"encounters": encounters, **record_tables}, "patient", patients
        ),
        _check_foreign_key(record_tables, "encounter", encounters),
        _check_start_before_birth(encounters, patients),
    ]
    is_total = F.col("check_name") == _ALL_ROWS
    total_rows = F.max(F.when(is_total, F.col("failed_rows"))).over(
        Window.partitionBy("table_name")
    )
    return (
        reduce(DataFrame.unionByName, results)
        .withColumn("total_rows", total_rows)
        .where(~is_total)
    )


def _run_row_checks(table_name: str, df: DataFrame) -> DataFrame:
    """Count the table's rows and the failures of each row-level check."""
    checks = {_ALL_ROWS: F.lit(True)}
    if table_name == "patients":
        checks["null_demographics"] = F.greatest(
            *map(F.isnull, ("birthdate", *CATEGORICAL_FEATURES))
        )
    else:
        checks["null_patient"] = F.isnull("patient")
    if table_name in _RECORD_TABLES:
        checks["null_encounter"] = F.isnull("encounter")
    if table_name in _PERIOD_TABLES:
        checks["null_start"] = F.isnull("start_time")
        checks["stop_before_start"] = F.col("stop_time") < F.col("start_time")
    return _aggregate_checks(
        df,
        {
            (table_name, check): F.count_if(is_invalid)
            for check, is_invalid in checks.items()
        },
    )


def _check_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    aliases = [f"cell_{position}" for position in range(len(df.columns))]
    row_counts = df.toDF(*aliases).groupBy(*aliases).count()
    return _aggregate_checks(
        row_counts, {(table_name, "repeated_row"): F.sum(F.col("count") - 1)}
    )


def _check_foreign_key(
    children: Mapping[str, DataFrame], foreign_key: str, parent: DataFrame
) -> DataFrame:
    """Count rows whose non-null ``foreign_key`` matches no parent ``id``.

    Aggregating by key before the join avoids skew from hot keys.
    """
    child_keys = (
        df.select(F.col(foreign_key).alias("id"), F.lit(name).alias("source"))
        for name, df in children.items()
    )
    orphan_counts = (
        reduce(DataFrame.unionByName, child_keys)
        .where(F.isnotnull("id"))
        .groupBy("id")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in children))
        .join(parent, "id", "left_anti")
    )
    return _aggregate_checks(
        orphan_counts,
        {(name, f"unknown_{foreign_key}"): F.sum(name) for name in children},
    )


def _check_start_before_birth(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    birthdates = patients.select(F.col("id").alias("patient"), "birthdate")
    starts = encounters.select("patient", "start_time")
    invalid_df = skew_aware_join(starts, birthdates, "patient").where(
        F.col("start_time") < F.col("birthdate")
    )
    return _aggregate_checks(
        invalid_df, {("encounters", "start_before_birth"): F.count("*")}
    )


def _aggregate_checks(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Aggregate ``df`` with ``count_exprs`` and return one row per table and check."""
    totals = df.agg(F.array(*map(F.zeroifnull, count_exprs.values())).alias("totals"))
    return totals.select(
        stack_rows(
            {
                "table_name": name,
                "check_name": check,
                "failed_rows": F.col("totals")[position],
            }
            for position, (name, check) in enumerate(count_exprs)
        )
    )
