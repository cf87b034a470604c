"""Jobs that prepare and profile the modelling table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS
from bounceback.operators import distributions, splitting
from bounceback.operators.cohort import LABEL, filter_cohort, index_admissions
from bounceback.operators.encoding import (
    fit_category_codes,
    build_encoded_feature_table,
)
from bounceback.operators.features import FEATURES, feature_table
from bounceback.operators.profiling import table_shapes, value_counts
from bounceback.operators.scaling import Scaler
from bounceback.operators.splitting import SEED
from bounceback.sources import files
from bounceback.sources.reports import publish
from bounceback.sources.tables import (
    ClinicalTables,
    read_clinical_tables,
    read_export,
    read_table,
)
from bounceback.workspace import materialize, resolve_output_folder


def modeling_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Publish the numerically encoded modelling table, along with its shape and label counts."""
    folder = resolve_output_folder(spark, output_dir, "modeling-table")
    modelling_df = build_modelling_table(spark, data_dir, window).select(
        "id", *FEATURES, LABEL
    )
    published_df = publish(
        {"modeling_table": modelling_df}, files.join(folder, "table")
    )["modeling_table"]
    summary = {
        "shape": table_shapes({"modeling_table": published_df.drop("id")}),
        "label_counts": value_counts(published_df, LABEL),
    }
    publish(summary, files.join(folder, "summary"))
    return published_df


def study_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the study's source and derived tables."""
    export_tables = read_export(spark, data_dir, keep_extra=True)
    features_df = feature_table(ClinicalTables.among(export_tables))
    derived_tables = {
        "admissions": filter_cohort(export_tables["encounters"]),
        "feature_table": features_df,
        "modeling_table": features_df.select(*FEATURES, LABEL),
    }
    return table_shapes({**export_tables, **derived_tables})


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index admissions per label to show the class imbalance."""
    return value_counts(
        index_admissions(read_table(spark, data_dir, "encounters")), LABEL
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer encodings of gender, race and ethnicity used in the modelling table."""
    return fit_category_codes(
        read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "patients"),
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Assign index admissions to a random 80/20 train/test split, stratified by label."""
    labels_df = index_admissions(
        read_table(spark, data_dir, "encounters"), window
    ).select("id", LABEL)
    return splitting.stratified_split(materialize(labels_df), seed=seed)


def split_balance_and_weights(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Return label counts per split and balanced class weights for the training set."""
    return splitting.summarize_splits(stratified_split(spark, data_dir, seed, window))


def standardized_train_test_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Standardize both splits using training statistics only, and publish split sizes and rates."""
    split_df = build_split_table(spark, data_dir, seed, window)
    folder = resolve_output_folder(spark, output_dir, "train-test-sets")
    publish({"split_sizes": splitting.split_sizes(split_df)}, folder)
    train_df, _ = splitting.get_train_and_test(split_df)
    return (
        Scaler.fit(train_df).transform(split_df).select("id", "split", *FEATURES, LABEL)
    )


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by readmission label."""
    return distributions.summarize_features(
        build_modelling_table(spark, data_dir), LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all features and the label pairwise to find redundant and predictive features."""
    return distributions.compute_correlations(
        build_modelling_table(spark, data_dir), [*FEATURES, LABEL]
    )


def yearly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each feature to help decide when to retrain."""
    modelling_df = build_modelling_table(spark, data_dir).withColumn(
        "admission_year", F.year("start_time")
    )
    return distributions.compute_ks_drift(modelling_df, "admission_year")


def build_modelling_table(
    spark: SparkSession, data_dir: str, window: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Build the modelling table lazily, retaining the patient and timestamp columns."""
    return build_encoded_feature_table(read_clinical_tables(spark, data_dir), window)


def materialize_modelling_table(
    spark: SparkSession, data_dir: str, window: int
) -> DataFrame:
    """Materialize the ID, feature and label columns of the modelling table."""
    return materialize(
        build_modelling_table(spark, data_dir, window).select("id", *FEATURES, LABEL)
    )


def build_split_table(
    spark: SparkSession, data_dir: str, seed: int, window: int
) -> DataFrame:
    """Materialize the modelling table and add a stratified ``split`` column."""
    return splitting.stratified_split(
        materialize_modelling_table(spark, data_dir, window), seed=seed
    )
