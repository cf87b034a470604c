"""Save and load a model with the artifacts needed to score new admissions."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from bounceback.models.base import Fitter, RiskModel
from bounceback.models.logistic import LogisticModel
from bounceback.models.trees import TreeModel, fit_boosted
from bounceback.operators.cohort import drop_last_admission
from bounceback.operators.encoding import label_encode
from bounceback.operators.scaling import Scaler
from bounceback.sources import files
from bounceback.sources.versions import VersionedFolder

_CODES_FILE = "category_codes.parquet"
_METADATA_FILE = "model.json"
_ENSEMBLE_FOLDER = "ensemble"


@dataclass(frozen=True)
class Scorer:
    """A fitted model and the category encodings used to train it."""

    model: RiskModel
    codes: DataFrame

    @classmethod
    def fit(
        cls, admissions: DataFrame, codes: DataFrame, fitter: Fitter = fit_boosted
    ) -> Self:
        """Train on the index admissions in the output of ``build_admission_features``."""
        return cls(fitter(label_encode(drop_last_admission(admissions), codes)), codes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest scorer version from ``folder``."""
        version_path = VersionedFolder(spark, folder).latest()
        return cls(
            _load_model(spark, version_path),
            spark.read.parquet(files.join(version_path, _CODES_FILE)),
        )

    def save(self, folder: str) -> None:
        """Save the model, feature order, scaling and category encodings as a new version."""
        spark = self.codes.sparkSession
        with VersionedFolder(spark, folder).writing() as version_path:
            _save_model(spark, self.model, version_path)
            self.codes.write.parquet(files.join(version_path, _CODES_FILE))

    def score(self, admissions: DataFrame) -> DataFrame:
        """Label-encode the raw categorical columns and score the admissions."""
        return self.model.score(label_encode(admissions, self.codes))


def _save_model(spark: SparkSession, model: RiskModel, folder: str) -> None:
    if isinstance(model, TreeModel):
        PipelineModel([model.ensemble]).save(files.join(folder, _ENSEMBLE_FOLDER))
        metadata = {"kind": "trees", "features": model.features}
    else:
        metadata = {"kind": "logistic", **asdict(model)}
    files.write_text(spark, files.join(folder, _METADATA_FILE), json.dumps(metadata))


def _load_model(spark: SparkSession, folder: str) -> RiskModel:
    metadata = json.loads(files.read_text(spark, files.join(folder, _METADATA_FILE)))
    if metadata["kind"] == "logistic":
        return LogisticModel(
            Scaler(**metadata["scaler"]),
            metadata["intercept"],
            metadata["coefficients"],
        )
    (ensemble,) = PipelineModel.load(files.join(folder, _ENSEMBLE_FOLDER)).stages
    return TreeModel(ensemble, tuple(metadata["features"]))
