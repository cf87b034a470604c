"""Jobs that train, validate, apply and explain the readmission models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.clinical import READMISSION_WINDOW_DAYS
from bounceback.models import shapley, validation
from bounceback.models.base import Fitter
from bounceback.models.coded_history import estimate_code_effects
from bounceback.models.deployment import Scorer
from bounceback.models.logistic import fit_logistic
from bounceback.models.trees import fit_boosted, fit_forest
from bounceback.operators.as_of import count_records_at_admission
from bounceback.operators.cohort import LABEL, filter_cohort
from bounceback.operators.curves import compare_models, compute_threshold_counts
from bounceback.operators.encoding import (
    fit_category_codes,
    build_encoded_feature_table,
)
from bounceback.operators.features import FEATURES, build_admission_features
from bounceback.operators.splitting import SEED, grouped_split, get_train_and_test
from bounceback.plans.preparation import (
    build_modelling_table,
    build_split_table,
    materialize_modelling_table,
)
from bounceback.sources import files
from bounceback.sources.reports import publish
from bounceback.sources.tables import read_clinical_tables, read_table
from bounceback.workspace import materialize, resolve_output_folder

# Inverse regularization strengths (C) for logistic regression, strongest regularization first.
PENALTY_GRID = (0.01, 0.1, 1.0, 10.0)
BACKTEST_YEARS = (2022, 2023, 2024)

# Maps features computed over a patient's full history to their equivalents as of admission.
_POINT_IN_TIME_FEATURES = {
    "total_conditions": "conditions_so_far",
    "total_medications": "medications_so_far",
    "polypharmacy": "polypharmacy_so_far",
}


def build_model_fitters(seed: int = SEED) -> dict[str, Fitter]:
    """Return fitters by model name, slowest first to minimize total time when run concurrently."""
    return {
        "gradient_boosting": partial(fit_boosted, seed=seed),
        "random_forest": partial(fit_forest, seed=seed),
        "logistic_regression": fit_logistic,
    }


def logistic_regression_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Score the test set with a class-weighted logistic regression, the linear baseline."""
    return _score_test_split(spark, data_dir, "logistic_regression", seed, window)


def random_forest_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Score the test set with a class-weighted random forest (100 trees, depth 10)."""
    return _score_test_split(spark, data_dir, "random_forest", seed, window)


def gradient_boosting_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Score the test set with gradient boosting (100 trees, depth 5), as used in deployment."""
    return _score_test_split(spark, data_dir, "gradient_boosting", seed, window)


def forest_top_features(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Return the top ``k`` features by random forest feature importance."""
    train_df, _ = get_train_and_test(build_split_table(spark, data_dir, seed, window))
    return fit_forest(train_df, seed=seed).top_features(spark, k)


def logistic_risk_factors(
    spark: SparkSession, data_dir: str, window: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return each feature's odds ratio per standard deviation, fitted on all index admissions."""
    return fit_logistic(materialize_modelling_table(spark, data_dir, window)).terms(
        spark
    )


def coded_history_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress readmission on all diagnosis, drug and procedure codes to find more risk factors."""
    return estimate_code_effects(
        read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "conditions", needs=["code"]),
        read_table(spark, data_dir, "medications", needs=["code", "start_time"]),
        read_table(spark, data_dir, "procedure_records", needs=["code"]),
    )


def explain_boosted_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Compute exact Shapley values for each test admission's gradient boosting score."""
    train_df, test_df = get_train_and_test(
        build_split_table(spark, data_dir, seed, window)
    )
    return shapley.explain(fit_boosted(train_df, seed=seed), test_df)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Cross-validate all three models on the same five folds to assess variance across splits."""
    modelling_df = materialize_modelling_table(spark, data_dir, window)
    return validation.cross_validate(
        modelling_df, build_model_fitters(seed), seed=seed
    ).drop("train_positives")


def grid_search_logistic(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = PENALTY_GRID,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Tune logistic regularization by cross-validation, then test the best model once."""
    candidates = {repr(c): partial(fit_logistic, c=c) for c in sorted(grid)}
    split_df = build_split_table(spark, data_dir, seed, window)
    results_df = validation.grid_search(split_df, candidates, seed=seed)
    return results_df.select(F.col("model_name").cast("double").alias("c"), "*").drop(
        "model_name"
    )


def patient_grouped_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Fit a logistic model on a patient-grouped split, score all rows and publish split AUCs."""
    modelling_df = build_modelling_table(spark, data_dir, window).select(
        "id", "patient", *FEATURES, LABEL
    )
    modelling_df = grouped_split(materialize(modelling_df), seed=seed)
    train_df, _ = get_train_and_test(modelling_df)
    scores_df = (
        fit_logistic(train_df)
        .score(modelling_df)
        .select("id", "patient", LABEL, "split", "score")
    )
    auc_df = compare_models(compute_threshold_counts(scores_df, ["split"]), ["split"])
    publish(
        {"split_areas": auc_df},
        resolve_output_folder(spark, output_dir, "grouped-validation"),
    )
    return scores_df


def temporal_backtest(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BACKTEST_YEARS,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Backtest each year with a model trained on earlier years, using point-in-time features."""
    tables = read_clinical_tables(
        spark, data_dir, needs={"medications": ["start_time"]}
    )
    admissions_df = filter_cohort(tables.encounters)
    modelling_df = materialize(
        build_encoded_feature_table(tables, window)
        .join(
            count_records_at_admission(
                admissions_df, tables.conditions, tables.medications
            ),
            "id",
        )
        .withColumns(
            {
                name: F.col(as_of_col)
                for name, as_of_col in _POINT_IN_TIME_FEATURES.items()
            }
        )
        .select("id", "start_time", "stop_time", *FEATURES, LABEL)
    )
    results_df = validation.backtest(
        modelling_df, {"logistic_regression": fit_logistic}, years, window
    )
    return results_df.drop("model_name")


def score_latest_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    window: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Fit the boosted model, save it under ``model`` and score each patient's latest admission."""
    folder = resolve_output_folder(spark, output_dir, "latest-scores")
    tables = read_clinical_tables(spark, data_dir)
    admissions_df = materialize(build_admission_features(tables, window))
    model_folder = files.join(folder, "model")
    category_codes = fit_category_codes(tables.encounters, tables.patients)
    Scorer.fit(admissions_df, category_codes, partial(fit_boosted, seed=seed)).save(
        model_folder
    )

    scored_admissions_df = Scorer.load(spark, model_folder).score(
        admissions_df.where("is_last")
    )
    scores_df = scored_admissions_df.select(
        "patient",
        "id",
        "age_at_admission",
        "prior_admits_365",
        "high_risk_conditions",
        "score",
        "prediction",
    )
    return publish({"scores": scores_df}, files.join(folder, "scores"))["scores"]


def _score_test_split(
    spark: SparkSession, data_dir: str, model_name: str, seed: int, window: int
) -> DataFrame:
    train_df, test_df = get_train_and_test(
        build_split_table(spark, data_dir, seed, window)
    )
    model = build_model_fitters(seed)[model_name](train_df)
    return model.score(test_df).select("id", LABEL, "score", "prediction")
