"""Integer column expressions. Division is exact, unlike Spark's floating-point ``/``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)
