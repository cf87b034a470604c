"""Ordinal encoding of gender, race and ethnicity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.functions.clinical import READMISSION_WINDOW_DAYS
from bounceback.operators.cohort import filter_cohort
from bounceback.operators.features import (
    CATEGORICAL_FEATURES,
    count_by,
    feature_table,
    fill_zero,
    project_demographics,
)
from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.scans import row_number
from bounceback.sources.tables import ClinicalTables
from bounceback.workspace import materialize_lookup


def fit_category_codes(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Assign zero-based codes to the categories in the index admissions, in code point order.

    A patient's index admission count is their admission count minus one, so no timeline has to be
    sorted. The mapping stays a DataFrame because free-text categories have unbounded cardinality.
    """
    frequencies = (
        count_by(filter_cohort(encounters), "patient", "admissions")
        .where(F.col("admissions") > 1)
        .join(project_demographics(patients), "patient", "left")
        .transform(fill_zero)
        .unpivot("admissions", list(CATEGORICAL_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(F.sum(F.col("admissions") - 1).alias("index_admissions"))
    )
    ranked = OrderedGroups.of(
        materialize_lookup(frequencies), ["feature"], ["category"]
    ).scan(seq=row_number())
    code = (F.col("seq") - 1).cast("int")
    return materialize_lookup(
        ranked.rows.select(
            "feature", "category", code.alias("code"), "index_admissions"
        )
    )


def label_encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each category with its code. Unseen categories get the highest code plus one."""
    cardinalities = codes.agg(
        *(F.count_if(F.col("feature") == name) for name in CATEGORICAL_FEATURES)
    ).first()
    encoded = df
    for name, unseen_code in zip(CATEGORICAL_FEATURES, cardinalities):
        lookup = codes.where(F.col("feature") == name).select(
            F.col("category").alias(name), F.col("code").alias("_code")
        )
        encoded = (
            encoded.join(lookup, name, "left")
            .withColumn(name, F.coalesce("_code", F.lit(unseen_code)))
            .drop("_code")
        )
    return encoded.select(*df.columns)


def build_encoded_feature_table(
    tables: ClinicalTables, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return the index admissions with all 17 features in numeric form, ready for modelling."""
    features_df, codes = run_concurrently(
        tables.encounters.sparkSession,
        lambda: feature_table(tables, window_days),
        lambda: fit_category_codes(tables.encounters, tables.patients),
    )
    return label_encode(features_df, codes)
