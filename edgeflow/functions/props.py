"""Text forms of typed property values, for filters that compare against text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def text_form(col: Column, dtype: T.DataType) -> Column:
    """Integers in plain decimal, booleans as ``true``/``false``, strings unchanged."""
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def is_falsy(col: Column, dtype: T.DataType) -> Column:
    """Null, the number 0, the empty string and false: values a highlight skips."""
    if isinstance(dtype, T.StringType):
        test = col == F.lit("")
    elif isinstance(dtype, T.BooleanType):
        test = ~col
    elif isinstance(dtype, _NUMERIC):
        test = col == F.lit(0)
    else:
        test = F.lit(False)
    return col.isNull() | test
