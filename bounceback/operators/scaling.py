"""Feature standardization using training set statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.operators.features import FEATURES


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's mean and divisor.

    The divisor is the population standard deviation, or 1 for a constant feature. MLlib's scaler
    would use the sample standard deviation, and would zero a constant feature in unseen data too.
    """

    means: Mapping[str, float]
    divisors: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        """Fit a scaler to ``features`` in one pass over ``df``."""
        return cls.fit_beside(df, features)[0]

    @classmethod
    def fit_beside(
        cls, df: DataFrame, features: Sequence[str], *extra_aggs: Column
    ) -> tuple[Self, list | None]:
        """Fit a scaler and evaluate ``extra_aggs`` in the same pass.

        Return the scaler and the aggregate values; the latter is ``None`` if ``df`` is empty.
        """
        vector = array_to_vector(F.array(*features))
        moments = Summarizer.metrics("count", "mean", "variance").summary(vector)
        # Group by a constant so that empty input returns no row instead of raising an error.
        stats_row = df.groupBy(F.lit("all")).agg(moments, *extra_aggs).first()
        if not stats_row:
            return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0)), None
        _, (count, means, sample_variances), *extra_values = stats_row
        stddevs = np.sqrt(sample_variances.toArray() * (count - 1) / count)
        scaler = cls(
            dict(zip(features, means.toArray().tolist())),
            {name: stddev or 1.0 for name, stddev in zip(features, stddevs.tolist())},
        )
        return scaler, extra_values

    def standard_scores(self) -> dict[str, Column]:
        """Return the z-score expression for each feature."""
        return {
            name: (F.col(name) - mean) / self.divisors[name]
            for name, mean in self.means.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns(self.standard_scores())
