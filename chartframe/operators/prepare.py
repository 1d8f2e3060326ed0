"""Projection, missing-value handling, sanitizing, sampling and name cleaning.

These are the steps a chart spec runs before it aggregates: keep the asked-for
columns, drop rows whose key or measure is missing, and turn NaN and infinities
into null before a chart or an export sees them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.functions.values import is_numeric, present, quoted, sanitize_value


def project_columns(df: DataFrame, columns: Sequence[str], sort_by: str | None = None) -> DataFrame:
    """Keep the listed columns in order and append the sort key when not listed.

    Names match exactly; unknown names are skipped. Raises ``ValueError`` when
    no column remains.
    """
    existing = set(df.columns)
    keep: list[str] = []
    for name in list(columns) + ([sort_by] if sort_by else []):
        if name in existing and name not in keep:
            keep.append(name)
    if not keep:
        raise ValueError(f"none of the columns {list(columns)!r} exist")
    return df.select(*[quoted(c) for c in keep])


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null, or NaN in a floating column.

    Infinities are values and stay. Unlike ``dropna`` this is a plain filter,
    which Spark pushes into the Parquet scan.
    """
    cond: Column | None = None
    for name in dict.fromkeys(columns):
        c = present(quoted(name), df.schema[name].dataType)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def sanitize_non_finite(df: DataFrame) -> DataFrame:
    """NaN, +inf and -inf become null in every floating value, nested ones included.

    Arrays keep their length, maps their keys; strings, integers, decimals and
    timestamps are untouched.
    """
    return df.select(*[sanitize_value(quoted(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the integer, floating and decimal columns in table order; booleans are dropped."""
    names = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    return df.select(*[quoted(c) for c in names])


def sample_rows(df: DataFrame, n: int = 4500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement, the same on every run.

    Each row gets a seeded hash of its content and the ``n`` smallest hashes are
    kept. Spark runs this as a per-partition top-n followed by one merge, so no
    task holds more than ``n`` rows, and the choice does not depend on how the
    input is split into files or partitions.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    cols = [quoted(c) for c in df.columns]
    ordered = [F.xxhash64(F.lit(seed), *cols)] + [
        quoted(f.name) for f in df.schema.fields if _orderable(f.dataType)
    ]
    return df.orderBy(*ordered).limit(n)


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.BinaryType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


_UNSAFE = re.compile(r"[^0-9a-zA-Z_]")


def clean_name(name: str) -> str:
    """Replace each character outside ASCII letters, digits and underscore by one underscore."""
    return _UNSAFE.sub("_", name)


def clean_column_name_expr(c: Column) -> Column:
    """The same cleaning as :func:`clean_name`, as a column expression."""
    return F.regexp_replace(c, r"[^0-9a-zA-Z_]", "_")


def unique_clean_names(names: Sequence[str]) -> list[str]:
    """Cleaned names made distinct ignoring case, in order: later copies get _2, _3, ...

    Suffixes already taken by an earlier name are skipped.
    """
    taken: set[str] = set()
    out: list[str] = []
    for name in names:
        base = clean_name(name)
        candidate = base
        k = 1
        while candidate.lower() in taken:
            k += 1
            candidate = f"{base}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its safe, distinct name."""
    return df.toDF(*unique_clean_names(df.columns))
