"""Data profiling for an export: table sizes, value counts, column profiles and sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.scans import row_number
from bounceback.sources.schemas import TEXT, TIME
from bounceback.workspace import materialize_lookup, create_literal_table

PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``row_count`` and ``column_count`` of each table."""
    shapes = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, shapes)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value of ``column``."""
    return (
        df.where(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def profile_export(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and per encounter class, ranked by count within each section."""

    def build_section(name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), F.col(item_col).alias("item"), "row_count"
        )

    class_counts = value_counts(tables["encounters"], "encounterclass")
    counts = materialize_lookup(
        build_section("table", table_shapes(tables), "table_name").unionByName(
            build_section("encounterclass", class_counts, "encounterclass")
        )
    )
    ranked = OrderedGroups.of(
        counts.withColumn("descending", -F.col("row_count")),
        ["section"],
        ["descending", "item"],
    ).scan(place=row_number())
    return ranked.rows.select(
        "section", "item", "row_count", F.col("place").cast("int")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string and timestamp column.

    Returns row, null and exact distinct counts, plus total length for strings and range for
    timestamps. Each column is scanned separately, and only its distinct values are shuffled.
    """
    column_specs = [
        (name, field.name, field.dataType == TEXT)
        for name, df in tables.items()
        for field in df.schema
        if field.dataType in (TEXT, TIME)
    ]
    values_df = reduce(
        DataFrame.union,
        (
            _select_column_values(tables[name], index, *spec)
            for index, (name, *spec) in enumerate(column_specs)
        ),
    )
    frequency = F.col("count")
    is_not_null = F.isnotnull("text") | F.isnotnull("time")
    column_stats = (
        values_df.groupBy("slot", "text", "time")
        .count()
        .groupBy("slot")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.sum(F.length("text") * frequency).alias("total_chars"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    column_metadata = create_literal_table(
        values_df.sparkSession,
        [(index, *spec) for index, spec in enumerate(column_specs)],
        "slot int, table_name string, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(column_stats, "slot", "left")
        .fillna(0)
        .withColumn("total_chars", F.when(F.col("is_text"), F.col("total_chars")))
        .drop("slot", "is_text")
    )


def estimate_patients(encounters: DataFrame) -> DataFrame:
    """Count encounters and estimate distinct patients per class, by year and for ``'all'`` years.

    The table is read once: the yearly HyperLogLog sketches are merged into the overall ones.
    """
    yearly_sketches = (
        encounters.where(F.isnotnull("encounterclass") & F.isnotnull("start_time"))
        .groupBy("encounterclass", F.year("start_time").alias("year"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("patient", _HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("encounterclass", "period")
        .agg(
            F.sum("visits").alias("encounter_count"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("patient_estimate"),
        )
    )


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per measure and group, with rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        df.withColumns(measures)
        .unpivot(group_col, list(measures), "measure", "value")
        .where(F.isnotnull("value"))
        .groupBy(group_col, "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            group_col,
            "measure",
            "value_count",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select(group_col, "measure", "pct", "value_count", "estimate")
    )


def _select_column_values(
    df: DataFrame, index: int, column: str, is_text: bool
) -> DataFrame:
    text_expr, time_expr = (
        (f"`{column}`", "NULL") if is_text else ("NULL", f"`{column}`")
    )
    return df.selectExpr(
        f"{index} AS slot",
        f"string({text_expr}) AS text",
        f"cast({time_expr} AS timestamp_ntz) AS time",
    )
