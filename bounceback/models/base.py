"""Base class and shared utilities for risk models."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.clinical import threshold_predict
from bounceback.operators.cohort import LABEL
from bounceback.operators.splitting import balanced_class_weight


class RiskModel(ABC):
    """A fitted model that predicts readmission probability."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (readmission probability) and thresholded ``prediction`` columns."""
        return self._with_score(df).withColumn(
            "prediction", threshold_predict(F.col("score"))
        )

    @abstractmethod
    def _with_score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with only the ``score`` column added."""


Fitter = Callable[[DataFrame], RiskModel]


class LabelCounts(NamedTuple):
    """Total and positive row counts of a training set."""

    rows: int
    positives: int

    @classmethod
    def of(cls, train_df: DataFrame) -> Self:
        """Compute label counts for ``train_df``, which must contain both classes."""
        return cls.checked(*train_df.agg(*cls.aggregates()).first())

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the count expressions so callers can compute other aggregates in the same pass."""
        return [F.count("*"), F.count_if(F.col(LABEL) == 1)]

    @classmethod
    def checked(cls, n_rows: int, n_positives: int) -> Self:
        """Create an instance, raising ValueError unless both classes are present."""
        if not 0 < n_positives < n_rows:
            raise ValueError(
                f"training needs both labels; {n_positives} of {n_rows} rows are positive"
            )
        return cls(n_rows, n_positives)

    def weight(self) -> Column:
        """Return the balanced class weight for each row."""
        class_count = F.when(F.col(LABEL) == 1, self.positives).otherwise(
            self.rows - self.positives
        )
        return balanced_class_weight(self.rows, class_count)
