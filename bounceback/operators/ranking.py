"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a 1-based rank in ``place``, avoiding a full sort."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``order`` with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so this is safe for skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= k)
