"""Expressions that explode one row into a fixed number of rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a ``select`` generator that emits one row per mapping of names to columns or values."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
