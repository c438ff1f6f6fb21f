"""Exact decimals from floating-point columns."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

EXACT_DECIMAL = "decimal(38,18)"


@F.arrow_udf(T.StringType())
def shortest_text(x: pa.Array) -> pa.Array:
    """The shortest decimal text that reads back as the same double.

    Spark's own cast to text may write a digit more than needed, depending on
    the Java version.
    """
    return pc.cast(x, pa.string())


def exact_decimal(c: str | Column) -> Column:
    """The decimal that a double's shortest text stands for, never rounded.

    NULL where the value is not finite or needs more than 20 digits before or
    18 after the point.
    """
    c = F.col(c) if isinstance(c, str) else c
    value = shortest_text(c).try_cast(EXACT_DECIMAL)
    return F.when(value.cast("double") == c, value)


def _exact_value(value, kind: T.DataType):
    """``value`` of type ``kind`` with every float in it as a decimal, or None where that does not fit."""
    if value is None:
        return None
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        number = Decimal(str(np.float32(value) if isinstance(kind, T.FloatType) else value))
        if not number.is_finite() or abs(number) >= 10**20:
            return None
        return None if number.as_tuple().exponent < -18 and number != round(number, 18) else number
    if isinstance(kind, T.StructType):
        return {f.name: _exact_value(value[f.name], f.dataType) for f in kind.fields}
    if isinstance(kind, T.ArrayType):
        return [_exact_value(x, kind.elementType) for x in value]
    if isinstance(kind, T.MapType):
        return [(k, _exact_value(x, kind.valueType)) for k, x in value]
    return value


def decimal_type(kind: T.DataType) -> T.DataType:
    """``kind`` with every float in it replaced by the decimal type that holds it exactly."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return T.DecimalType(38, 18)
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, decimal_type(f.dataType), f.nullable) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(decimal_type(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, decimal_type(kind.valueType))
    return kind


def exact_decimals(c: str | Column, kind: T.DataType) -> Column:
    """``exact_decimal`` for every float and double within a column of type ``kind``."""
    target = decimal_type(kind)

    @F.arrow_udf(target)
    def convert(values: pa.Array) -> pa.Array:
        return pa.array([_exact_value(v, kind) for v in values.to_pylist()], to_arrow_type(target))

    return convert(c)
