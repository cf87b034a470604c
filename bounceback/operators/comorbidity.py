"""Keyword matching for high-risk conditions, and their onset dates relative to admissions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.integers import flag
from bounceback.functions.text import contains_keyword

# Phrases that mark a diagnosis as high-risk. Matched as substrings, so "Prediabetes" counts.
HIGH_RISK_KEYWORDS = (
    "diabetes",
    "heart failure",
    "myocardial infarction",
    "kidney",
    "chronic obstructive",
    "hypertension",
    "stroke",
)


def compute_keyword_onsets(
    conditions: DataFrame, keywords: Sequence[str] = HIGH_RISK_KEYWORDS
) -> DataFrame:
    """Return the earliest onset and the number of dated diagnoses per patient and keyword."""
    matches = (
        F.when(contains_keyword(F.col("description"), keyword), keyword)
        for keyword in keywords
    )
    # A plain explode would make Spark check for an empty array first, searching the text twice.
    return (
        conditions.where(F.isnotnull("patient") & F.isnotnull("start_time"))
        .select("patient", "start_time", F.array(*matches).alias("matches"))
        .withColumn("keyword", F.explode_outer("matches"))
        .where(F.isnotnull("keyword"))
        .groupBy("patient", "keyword")
        .agg(F.min("start_time").alias("onset"), F.count("*").alias("matching_rows"))
    )


def build_condition_history(
    conditions: DataFrame, keywords: Sequence[str] = HIGH_RISK_KEYWORDS
) -> DataFrame:
    """Return one row per patient with ``total_conditions`` and ``onsets`` in keyword order.

    The earliest onset alone determines whether a condition is known at an admission, so one row
    covers all of a patient's admissions and can be joined to them without fan-out.
    """
    onsets = {
        f"onset_{index}": F.when(
            contains_keyword(F.col("description"), keyword), F.col("start_time")
        )
        for index, keyword in enumerate(keywords)
    }
    return (
        conditions.where(F.col("patient").isNotNull())
        .withColumns(onsets)
        .groupBy("patient")
        .agg(
            F.count("*").alias("total_conditions"),
            F.array(*map(F.min, onsets)).alias("onsets"),
        )
    )


def condition_flags_at_admission(
    keywords: Sequence[str] = HIGH_RISK_KEYWORDS,
) -> dict[str, Column]:
    """Flag whether each keyword was diagnosed by ``start_time``; requires an ``onsets`` column."""
    return {
        keyword: (F.col("onsets")[index] <= F.col("start_time")).eqNullSafe(True)
        for index, keyword in enumerate(keywords)
    }


def high_risk_count(keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> Column:
    """Count the keywords diagnosed by ``start_time``."""
    return reduce(
        operator.add, map(flag, condition_flags_at_admission(keywords).values())
    )


def high_risk_list(keywords: Sequence[str] = HIGH_RISK_KEYWORDS) -> Column:
    """Return the keywords diagnosed by ``start_time`` as a comma-separated string."""
    return F.concat_ws(
        ",",
        *(
            F.when(is_diagnosed, keyword)
            for keyword, is_diagnosed in condition_flags_at_admission(keywords).items()
        ),
    )
