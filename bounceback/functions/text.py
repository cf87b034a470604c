"""Expressions for cleaning and matching raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries use for missing values in text exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of ``NULL_MARKERS`` with null, without trimming or case folding."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def contains_keyword(text: Column, keyword: str) -> Column:
    """Return whether ``text`` contains ``keyword``, ignoring case. Null text returns false."""
    return F.lower(text).contains(keyword.lower()).eqNullSafe(True)


def plain_decimal(text: Column) -> Column:
    """Parse a decimal such as ``-7.25``; return null for ``<5``, ``7,2``, words or padded text."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
