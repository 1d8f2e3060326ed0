"""Column profiles: kinds, spread, range, cardinality, examples and semantic tags.

Each profile is one aggregation over the table whose result row is unpivoted
into one row per column, so the number of scans does not grow with the number
of columns. Exact cardinalities instead read each column by itself, which keeps
the memory of a task to the distinct values of one column; ``exact=False`` uses
fixed-size HyperLogLog sketches in one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.functions.values import finite, is_floating, is_numeric, quoted

DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "d MMM yyyy")  # text forms accepted as dates
DATE_SHARE = 0.9  # share of non-null text values that must parse for a text column to be a date
CATEGORY_RATIO = 0.5  # distinct values / all rows below which text is a category
TAG_SHARE = 0.9  # share of non-null values a semantic tag's test must hold for


def _unpivot(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*entries)))


def _is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _distinct_input(c: Column, dtype: T.DataType) -> Column:
    """The value for distinct counting: null for missing (null, and NaN in floating columns)."""
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


# ---------------------------------------------------------------- numeric and temporal


def profile_numeric(df: DataFrame) -> DataFrame:
    """``(column_name, std, min_value, max_value)`` of every numeric column, over finite values only."""
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, std double, min_value double, max_value double")
    aggs = []
    for i, f in enumerate(fields):
        v = F.when(finite(quoted(f.name), f.dataType), quoted(f.name).cast("double"))
        aggs += [F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _unpivot(
        row,
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ],
    )


def profile_temporal(df: DataFrame) -> DataFrame:
    """``(column_name, earliest, latest)`` of every date and timestamp column."""
    fields = [f for f in df.schema.fields if _is_temporal(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, earliest timestamp_ntz, latest timestamp_ntz")
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.min(quoted(f.name)).alias(f"lo{i}"), F.max(quoted(f.name)).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _unpivot(
        row,
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"lo{i}").cast("timestamp_ntz").alias("earliest"),
                F.col(f"hi{i}").cast("timestamp_ntz").alias("latest"),
            )
            for i, f in enumerate(fields)
        ],
    )


# ---------------------------------------------------------------- cardinality


def profile_cardinality(df: DataFrame, exact: bool = True, lg_k: int = 14) -> DataFrame:
    """``(column_name, num_unique_values)``: distinct non-missing values per column.

    Null is never counted and NaN not in floating columns; strings compare
    exactly and arrays as whole values. Exact counts read one column at a time,
    so that no task holds the values of several. ``exact=False`` returns estimates
    (``num_unique_estimate``, double) from one HyperLogLog sketch per column
    over a 64-bit hash of each value; ``lg_k=14`` gives about 0.8% relative
    standard error. Each sketch is a single binary aggregation buffer of fixed
    size, merged across tasks.
    """
    values = {f.name: _distinct_input(quoted(f.name), f.dataType) for f in df.schema.fields}
    if exact:
        counts = [
            df.agg(F.count_distinct(v).alias("num_unique_values")).select(F.lit(name).alias("column_name"), "num_unique_values")
            for name, v in values.items()
        ]
        return reduce(DataFrame.unionAll, counts)
    sketches = [F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), lg_k) for v in values.values()]
    row = df.agg(*[F.hll_sketch_estimate(sketch).alias(f"d{i}") for i, sketch in enumerate(sketches)])
    return _unpivot(
        row,
        [
            F.struct(F.lit(name).alias("column_name"), F.col(f"d{i}").cast("double").alias("num_unique_estimate"))
            for i, name in enumerate(values)
        ],
    )


# ---------------------------------------------------------------- samples


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def profile_samples(df: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """``(column_name, samples)``: up to ``n`` distinct non-missing values per column, as text.

    The values with the ``n`` smallest seeded hashes are kept per column. The
    ``row_number() <= n`` filter becomes a per-partition group limit before the
    shuffle, so no task ever holds a whole column.
    """
    fields = df.schema.fields
    cells = hashed_cells(df, seed)
    per_col = samples_from_cells(cells, distinct_hashes(cells), n)
    names = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "ordinal int, column_name string"
    )
    return names.join(per_col, "ordinal", "left").select(
        "column_name", F.coalesce("samples", F.array().cast("array<string>")).alias("samples")
    )


# ---------------------------------------------------------------- kinds


# Cheap shape test run before the date parser: the three accepted forms.
DATE_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{1,2} [A-Za-z]{3} [0-9]{4})$"


def date_text(c: Column) -> Column:
    """True when trimmed text parses in one of :data:`DATE_FORMATS`.

    A regular-expression test on the text's shape runs first, so long or
    free-form text never reaches the (much slower) date parser.
    """
    t = F.trim(c)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)).isNotNull() for fmt in DATE_FORMATS]
    out = parsed[0]
    for p in parsed[1:]:
        out = out | p
    return F.when(t.rlike(DATE_SHAPE), out).otherwise(F.lit(False))


def _kind_by_type(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if is_numeric(dtype):
        return "number"
    if _is_temporal(dtype):
        return "date"
    if isinstance(dtype, T.StringType):
        return None
    return "other"


def _kind_aggs(df: DataFrame) -> list[Column]:
    """Aggregates needed to label text columns: non-null count, date parses, distinct count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        if _kind_by_type(f.dataType) is None:
            c = quoted(f.name)
            aggs += [
                F.count(c).alias(f"nn{i}"),
                F.count_if(date_text(c)).alias(f"dt{i}"),
                F.count_distinct(c).alias(f"dk{i}"),
            ]
    return aggs


def _kind_expr(df: DataFrame, i: int, f: T.StructField) -> Column:
    fixed = _kind_by_type(f.dataType)
    if fixed is not None:
        return F.lit(fixed)
    nn, dt, dk, rows = F.col(f"nn{i}"), F.col(f"dt{i}"), F.col(f"dk{i}"), F.col("_rows")
    return (
        F.when(nn == 0, F.lit("category"))
        .when(dt >= F.lit(DATE_SHARE) * nn, F.lit("date"))
        .when(dk < F.lit(CATEGORY_RATIO) * rows, F.lit("category"))
        .otherwise(F.lit("string"))
    )


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """``(column_name, ordinal, kind)``: number, boolean, date, category, string or other.

    Types decide for non-text columns. A text column is a date when at least
    90% of its non-null values parse as a date, otherwise a category when its
    distinct values are fewer than half of all rows, otherwise a string.
    """
    row = df.agg(*_kind_aggs(df))
    return _unpivot(
        row,
        [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"), _kind_expr(df, i, f).alias("kind")
            )
            for i, f in enumerate(df.schema.fields)
        ],
    )


# ---------------------------------------------------------------- semantic tags

_OCTET = r"[0-9]{1,3}"
TAG_RULES = (
    # (tag, value pattern on trimmed text, column-name hint or None), tested in this order.
    ("email", r"^[^@\s]*@[^@\s]*\.[^@\s]*$", None),
    ("url", r"^https?://\S", None),
    ("ip address", rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$", None),
    ("zip code", r"^[0-9]{5}(-[0-9]{4})?$", ("zip", "postal")),
    ("gender", None, None),
    ("latitude", None, ("lat",)),
    ("longitude", None, ("lon", "lng")),
    ("number", None, None),
)
GENDER_VALUES = ("male", "female", "m", "f", "non-binary", "other")  # accepted gender spellings, any case


NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"  # finite decimal or scientific text


def _finite_number(c: Column, dtype: T.DataType) -> Column:
    """The value as a finite double, or null (NaN and infinities fail numeric tests).

    Text is converted only when it has the shape of a finite number, so free
    text never reaches the (slow, failing) conversion.
    """
    if is_numeric(dtype):
        v = c.cast("double")
    else:
        t = F.trim(c)
        v = F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


NUMERIC_TAGS = ("zip code", "latitude", "longitude", "number")  # the tags that a numeric column can get


def _tag_tests(t: Column, num: Column, name: str, dtype: T.DataType) -> dict[str, Column]:
    """The tag tests of one column, over its trimmed text ``t`` and finite numeric value ``num``.

    A cheap look at the length or a required character comes before each pattern.
    """
    hopeful = {
        "email": t.contains("@"), "url": t.startswith("http"), "ip address": F.length(t) <= 15,
        "zip code": F.length(t) <= 10,
    }
    lname = name.lower()
    tests: dict[str, Column] = {}
    for tag, pattern, hints in TAG_RULES:
        if hints is not None and not any(h in lname for h in hints):
            continue
        if is_numeric(dtype) and tag not in NUMERIC_TAGS:
            continue
        if tag == "ip address":
            parts = F.split(t, r"\.")
            test = hopeful[tag] & t.rlike(pattern) & F.forall(parts, lambda p: p.cast("int") <= 255)
        elif pattern is not None:
            test = hopeful[tag] & t.rlike(pattern)
        elif tag == "gender":
            test = (F.length(t) <= max(len(g) for g in GENDER_VALUES)) & F.lower(t).isin(*GENDER_VALUES)
        elif tag == "latitude":
            test = num.between(-90, 90)
        elif tag == "longitude":
            test = num.between(-180, 180)
        else:
            test = num.isNotNull()
        tests[tag] = F.coalesce(test, F.lit(False))
    return tests


def tag_semantic_types(df: DataFrame, min_share: float = TAG_SHARE) -> DataFrame:
    """``(column_name, tag)``: the first tag whose test holds for ``min_share`` of non-null values.

    Tags, in order: email, url, ip address, zip code (name hint zip or postal),
    gender, latitude (name hint lat), longitude (name hint lon or lng), number.
    Booleans, dates, timestamps, nested values and empty columns get no tag.
    Each column's trimmed text and numeric value are computed once in a
    projection; the tests become 0/1 columns summed in one aggregation.
    """
    skipped = (T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.ArrayType, T.MapType, T.StructType,
               T.BinaryType)
    tested = [(i, f) for i, f in enumerate(df.schema.fields) if not isinstance(f.dataType, skipped)]
    prepared = df.select(
        *[
            x
            for i, f in tested
            for x in (
                F.trim(quoted(f.name).cast("string")).alias(f"t{i}"),
                _finite_number(quoted(f.name), f.dataType).alias(f"n{i}"),
            )
        ]
    )
    flags = []
    plan: dict[int, list[str]] = {}
    for i, f in tested:
        t, num = F.col(f"t{i}"), F.col(f"n{i}")
        flags.append(t.isNotNull().cast("int").alias(f"nn{i}"))
        plan[i] = []
        for k, (tag, test) in enumerate(_tag_tests(t, num, f.name, f.dataType).items()):
            flags.append((t.isNotNull() & test).cast("int").alias(f"t{i}_{k}"))
            plan[i].append(tag)
    if flags:
        names = [x for i in plan for x in [f"nn{i}"] + [f"t{i}_{k}" for k in range(len(plan[i]))]]
        row = prepared.select(*flags).agg(*[F.sum(name).alias(name) for name in names])
    else:
        row = df.limit(1).select(F.lit(1).alias("_x"))
    entries = []
    for i, f in enumerate(df.schema.fields):
        tag: Column = F.lit(None).cast("string")
        tags = plan.get(i, [])
        if tags:
            nn = F.col(f"nn{i}")
            for k in reversed(range(len(tags))):
                tag = F.when((nn > 0) & (F.col(f"t{i}_{k}") >= F.lit(min_share) * nn), F.lit(tags[k])).otherwise(tag)
        entries.append(F.struct(F.lit(f.name).alias("column_name"), tag.alias("tag")))
    return _unpivot(row, entries)


# ---------------------------------------------------------------- full summary


def _distinct_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text for distinct counting and samples; null when missing.

    Floating zero is normalized so 0.0 and -0.0 count once, as they compare equal.
    """
    if is_floating(dtype):
        c = F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0)).otherwise(c))
    return F.when(c.isNotNull(), _text(c, dtype))


def hashed_cells(df: DataFrame, seed: int) -> DataFrame:
    """``(ordinal, text, h1, h2)``: every non-missing cell, 0-based ordinal, with a 128-bit hash of its text."""
    entries = [
        F.struct(F.lit(i).alias("ordinal"), _distinct_text(quoted(f.name), f.dataType).alias("text"))
        for i, f in enumerate(df.schema.fields)
    ]
    cells = df.select(F.inline(F.array(*entries))).filter(F.col("text").isNotNull())
    return cells.select(
        "*", *[F.xxhash64(F.lit(seed + k), "ordinal", "text").alias(f"h{k + 1}") for k in range(2)]
    )


def distinct_hashes(cells: DataFrame) -> DataFrame:
    """``(ordinal, h1, h2)``: one row per distinct value of every column; no text crosses the shuffle."""
    return cells.select("ordinal", "h1", "h2").distinct()


def samples_from_cells(cells: DataFrame, distinct: DataFrame, n: int) -> DataFrame:
    """``(ordinal, samples)``: the ``n`` distinct texts with the smallest seeded hash per column.

    The smallest hashes, at most ``n`` per column, are looked up among the
    cells, so only texts that become samples leave their tasks.
    """
    w = Window.partitionBy("ordinal").orderBy("h1", "h2")
    first = distinct.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    picked = cells.join(F.broadcast(first), ["ordinal", "h1", "h2"])
    return picked.groupBy("ordinal").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("_rn", "text"))), lambda s: s["text"]).alias("samples")
    )


def profile_dataset(df: DataFrame, n_samples: int = 3, seed: int = 42, method: str = "default") -> DataFrame:
    """The full profile: ``column_name, ordinal, kind, std, min_value, max_value, num_unique_values, samples``.

    Three passes over the table, whatever its width: one plain aggregation for
    kinds, spread and ranges, one reduced to the distinct hashes of each
    column's values, and one that looks up the texts of the samples.
    ``method='columns'`` returns only ``column_name, ordinal`` from the schema.
    """
    fields = df.schema.fields
    if method == "columns":
        return df.sparkSession.createDataFrame(
            [(f.name, i + 1) for i, f in enumerate(fields)], "column_name string, ordinal int"
        )
    if method != "default":
        raise ValueError(f"unknown profile method {method!r}")
    cells = hashed_cells(df, seed)
    distinct = distinct_hashes(cells)
    uniques = distinct.groupBy(F.col("ordinal").alias("_i")).agg(F.count(F.lit(1)).alias("num_unique_values"))
    samples = samples_from_cells(cells, distinct, n_samples).withColumnRenamed("ordinal", "_i")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = quoted(f.name)
        if _kind_by_type(f.dataType) is None:
            aggs += [F.count(c).alias(f"nn{i}"), F.count_if(date_text(c)).alias(f"dt{i}")]
        if is_numeric(f.dataType):
            fin = F.when(finite(c, f.dataType), c)
            aggs += [
                F.stddev_samp(fin.cast("double")).alias(f"s{i}"),
                F.min(fin).alias(f"lo{i}"),
                F.max(fin).alias(f"hi{i}"),
            ]
        elif _is_temporal(f.dataType):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        has_range = is_numeric(f.dataType) or _is_temporal(f.dataType)
        fixed = _kind_by_type(f.dataType)
        entries.append(
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                (F.lit(fixed) if fixed else F.lit(None).cast("string")).alias("_fixed_kind"),
                (F.col(f"nn{i}") if fixed is None else F.lit(None).cast("long")).alias("_nn"),
                (F.col(f"dt{i}") if fixed is None else F.lit(None).cast("long")).alias("_dt"),
                F.col("_rows").alias("_rows"),
                (F.col(f"s{i}") if is_numeric(f.dataType) else F.lit(None).cast("double")).alias("std"),
                (F.col(f"lo{i}").cast("string") if has_range else F.lit(None).cast("string")).alias("min_value"),
                (F.col(f"hi{i}").cast("string") if has_range else F.lit(None).cast("string")).alias("max_value"),
            )
        )
    base = _unpivot(row, entries)
    joined = base.join(uniques, "_i", "left").join(samples, "_i", "left")
    dk = F.coalesce(F.col("num_unique_values"), F.lit(0))
    kind = F.coalesce(
        F.col("_fixed_kind"),
        F.when(F.col("_nn") == 0, F.lit("category"))
        .when(F.col("_dt") >= F.lit(DATE_SHARE) * F.col("_nn"), F.lit("date"))
        .when(dk < F.lit(CATEGORY_RATIO) * F.col("_rows"), F.lit("category"))
        .otherwise(F.lit("string")),
    )
    return joined.select(
        "column_name", "ordinal", kind.alias("kind"), "std", "min_value", "max_value",
        dk.cast("long").alias("num_unique_values"),
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )
