"""Parse and clean numeric values from dirty input.

Spark orders NaN above every number and propagates it through sums. Here NaN always means "missing", so values
pass through :func:`nan_to_null` or :func:`finite_or_null` before they are compared or averaged.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructField

from dewline.functions.columns import ColumnOrName, column

_UNSIGNED_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_floating(data_type: DataType) -> bool:
    """Return whether ``data_type`` is a floating-point type, and so can hold NaN."""
    return isinstance(data_type, DoubleType | FloatType)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(column(value), lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def parse_measure(text: ColumnOrName) -> Column:
    """Parse a logged measurement as a decimal or infinity, ignoring surrounding ASCII whitespace.

    Anything else returns null. A plain cast would also accept ``NaN``, ``21f``, ``21d`` and hexadecimal floats.
    """
    return _cast_if_matching(
        column(text),
        rf"\A\s*+[+-]?(?:{_UNSIGNED_DECIMAL_PATTERN}|(?i:infinity|inf))\s*+\z",
    )


def as_number(field: StructField) -> Column:
    """Convert a measurement column to double. Non-numeric types are parsed with :func:`parse_measure`."""
    if isinstance(field.dataType, NumericType):
        return column(field.name).cast("double")
    return parse_measure(column(field.name).cast("string"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return _cast_if_matching(
        column(text), rf"\A *+[+-]?{_UNSIGNED_DECIMAL_PATTERN} *+\z"
    )


def _cast_if_matching(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("double"))
