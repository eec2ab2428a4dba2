"""Data cleaning expressions. The rest of the library represents missing values only as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, lit, nullif, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer doesn't inline it into downstream filters."""
    return explode_outer(array(expr))
