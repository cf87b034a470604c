"""End-to-end readmission study pipeline, from clinical export to published evaluation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently
from bounceback.functions.clinical import READMISSION_WINDOW_DAYS, readmission_flag
from bounceback.models.base import RiskModel
from bounceback.operators import confusion, curves, profiling, rates, splitting
from bounceback.operators.cohort import LABEL
from bounceback.operators.encoding import build_encoded_feature_table
from bounceback.operators.features import FEATURES
from bounceback.operators.splitting import SEED
from bounceback.plans.training import build_model_fitters
from bounceback.sources import files
from bounceback.sources.reports import publish
from bounceback.sources.tables import ClinicalTables, read_clinical_tables, read_export
from bounceback.workspace import materialize, resolve_output_folder

FINAL_MODEL = "gradient_boosting"
IMPORTANCE_MODEL = "random_forest"

# The baseline run, plus a sensitivity run with a longer window and a different seed.
SENSITIVITY_WINDOWS = (READMISSION_WINDOW_DAYS, 90)
SENSITIVITY_SEEDS = (SEED, 7)


def readmission_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    window: int = READMISSION_WINDOW_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Profile an export, train the three models on one split, and publish their evaluation.

    Publishes ``table_shapes``, ``encounter_classes``, ``readmission_rate``, ``label_counts``,
    ``split_sizes``, ``roc_curve``, ``pr_curve``, ``confusion_matrix`` and ``class_report`` (both
    for gradient boosting), ``top_features`` (random forest), ``risk_scores`` (test set, in the
    schema the score evaluation jobs expect) and ``models``. Returns the ``models`` table.
    """
    export_tables = read_export(spark, data_dir, keep_extra=True)
    tables = ClinicalTables.among(export_tables)
    features_df = materialize(build_encoded_feature_table(tables, window))
    split_df = splitting.stratified_split(features_df, seed=seed)
    derived_tables = {
        "feature_table": features_df,
        "modeling_table": features_df.select(*FEATURES, LABEL),
    }
    report = {
        "table_shapes": profiling.table_shapes({**export_tables, **derived_tables}),
        "encounter_classes": profiling.value_counts(
            tables.encounters, "encounterclass"
        ),
        "readmission_rate": rates.summarize_labelled_admissions(
            tables.encounters, features_df
        ),
        "label_counts": profiling.value_counts(features_df, LABEL),
        "split_sizes": splitting.split_sizes(split_df),
        **_train_and_evaluate(split_df, seed),
    }
    return publish(
        report, resolve_output_folder(spark, output_dir, "study"), file_format
    )["models"]


def publish_study_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Sequence[int] = SENSITIVITY_WINDOWS,
    seeds: Sequence[int] = SENSITIVITY_SEEDS,
) -> DataFrame:
    """Run the study for each (window, seed) pair and publish every model's test scores.

    Each run publishes ``risk_scores`` to ``window-<days>-seed-<seed>``, then computes AUC metrics
    from the published scores and publishes them as ``areas`` in its ``evaluation`` subfolder.
    A rerun replaces only the tables in that run's folder.
    """
    folder = resolve_output_folder(spark, output_dir, "study-scores")
    run_configs = dict.fromkeys(zip(windows, seeds, strict=True))
    features_df = materialize(
        build_encoded_feature_table(read_clinical_tables(spark, data_dir))
    )

    def publish_run(run_config: tuple[int, int]) -> DataFrame:
        window, seed = run_config
        labelled_df = features_df.withColumn(
            LABEL, readmission_flag(F.col("days_to_next"), window)
        )
        _, scores_df = _fit_and_score(
            splitting.stratified_split(labelled_df, seed=seed), seed
        )
        run_folder = files.join(folder, f"window-{window}-seed-{seed}")
        published_df = publish({"risk_scores": _to_risk_scores(scores_df)}, run_folder)[
            "risk_scores"
        ]
        thresholds_df = curves.compute_threshold_counts(
            published_df.withColumnRenamed("readmitted", LABEL)
        )
        publish(
            {"areas": curves.compare_models(thresholds_df)},
            files.join(run_folder, "evaluation"),
        )
        config_cols = F.lit(window).alias("window_days"), F.lit(seed).alias("seed")
        return published_df.select(
            *config_cols, "model_name", "encounter", "readmitted", "score"
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, publish_run, run_configs).values(),
    )


def _fit_and_score(
    split_df: DataFrame, seed: int
) -> tuple[dict[str, RiskModel], DataFrame]:
    """Fit each model on the training set and return the models and materialized test scores."""
    train_df, test_df = splitting.get_train_and_test(split_df)
    fitters = build_model_fitters(seed)

    def fit_and_score(name: str) -> tuple[RiskModel, DataFrame]:
        model = fitters[name](train_df)
        scores_df = materialize(
            model.score(test_df).select("id", "stop_time", LABEL, "score")
        )
        return model, scores_df.withColumn("model_name", F.lit(name))

    models, score_dfs = zip(
        *map_concurrently(split_df.sparkSession, fit_and_score, fitters).values()
    )
    return dict(zip(fitters, models)), reduce(DataFrame.unionByName, score_dfs)


def _to_risk_scores(scores_df: DataFrame) -> DataFrame:
    """Convert test scores to labelled ``risk_scores`` records, timestamped at discharge."""
    return scores_df.select(
        F.col("id").alias("encounter"),
        "model_name",
        F.col("stop_time").alias("scored_at"),
        "score",
        F.col(LABEL).alias("readmitted"),
    )


def _train_and_evaluate(split_df: DataFrame, seed: int) -> dict[str, DataFrame]:
    models, scores_df = _fit_and_score(split_df, seed)
    train_df, _ = splitting.get_train_and_test(split_df)
    thresholds_df = materialize(curves.compute_threshold_counts(scores_df))
    confusion_df = confusion.compute_confusion_from_cases(
        scores_df.where(F.col("model_name") == FINAL_MODEL)
    )
    return {
        "risk_scores": _to_risk_scores(scores_df),
        "roc_curve": curves.roc_curve(thresholds_df),
        "pr_curve": curves.pr_curve(thresholds_df),
        "confusion_matrix": confusion.confusion_matrix(confusion_df),
        "class_report": confusion.classification_report(confusion_df),
        "top_features": models[IMPORTANCE_MODEL].top_features(split_df.sparkSession),
        "models": curves.compute_curve_metrics(thresholds_df).select(
            "model_name",
            F.lit(train_df.count()).cast("long").alias("train_rows"),
            F.col("cases").alias("test_rows"),
            F.col("positives").alias("test_positives"),
            "roc_auc",
            "pr_auc",
            "accuracy",
        ),
    }
