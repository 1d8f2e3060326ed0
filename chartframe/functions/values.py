"""Missing and non-finite values.

Chart inputs treat null, NaN and the infinities as missing; a spec's
aggregation treats only null and NaN as missing and keeps the infinities.
These helpers express both rules with built-in expressions, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, floating and decimal types; booleans are not numbers here."""
    return isinstance(dtype, T.NumericType)


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def present(c: Column, dtype: T.DataType) -> Column:
    """True when the value is not null and, for floating types, not NaN."""
    if is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def finite(c: Column, dtype: T.DataType) -> Column:
    """True when the value is present and, for floating types, not infinite."""
    if is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))
    return c.isNotNull()


def finite_or_null(c: Column) -> Column:
    """The double value itself when finite, otherwise null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def sanitize_value(c: Column, dtype: T.DataType) -> Column:
    """NaN and infinities to null, recursing into arrays, maps and structs.

    Every other value, strings such as 'NaN' included, passes unchanged.
    """
    if is_floating(dtype):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)
    if isinstance(dtype, T.ArrayType) and _holds_floating(dtype.elementType):
        return F.transform(c, lambda e: sanitize_value(e, dtype.elementType))
    if isinstance(dtype, T.MapType) and _holds_floating(dtype.valueType):
        return F.transform_values(c, lambda _k, v: sanitize_value(v, dtype.valueType))
    if isinstance(dtype, T.StructType) and _holds_floating(dtype):
        out = c
        for field in dtype.fields:
            if _holds_floating(field.dataType):
                out = out.withField(field.name, sanitize_value(c.getField(field.name), field.dataType))
        return F.when(c.isNotNull(), out)
    return c


def _holds_floating(dtype: T.DataType) -> bool:
    if is_floating(dtype):
        return True
    if isinstance(dtype, T.ArrayType):
        return _holds_floating(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _holds_floating(dtype.valueType)
    if isinstance(dtype, T.StructType):
        return any(_holds_floating(f.dataType) for f in dtype.fields)
    return False


_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(c: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970-01-01 as a double, independent of the session time zone.

    Dates count whole days; wall-clock timestamps (without a zone) are measured
    from the wall-clock epoch; instants use their UTC epoch.
    """
    if isinstance(dtype, T.DateType):
        return (F.unix_date(c).cast("double") * F.lit(86_400_000_000.0))
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c).cast("double")
    return F.unix_micros(c).cast("double")


def quoted(name: str) -> Column:
    """A column by exact name; backticks keep dots and spaces in raw headers literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def round_doubles(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column, for stable comparison of computed statistics."""
    cols = []
    for field in df.schema.fields:
        c = quoted(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.round(c, digits).alias(field.name)
        cols.append(c)
    return df.select(*cols)
