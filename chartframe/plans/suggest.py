"""Chart suggestions from the data alone: how much one column explains another, for all pairs of a table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.functions.values import finite, quoted
from chartframe.plans.profile import infer_column_kinds

SCHEMA = "column_x string, column_y string, chart string, n bigint, strength double"
#: Longer texts are grouped by their digest, which is itself longer than this.
LONGEST_KEY = 32


def _number(df: DataFrame, name: str) -> Column:
    """A column's finite values as doubles."""
    return F.when(finite(quoted(name), df.schema[name].dataType), quoted(name).cast("double"))


def number_pairs(df: DataFrame, numbers: list[str], block: int = 64) -> DataFrame:
    """Squared Pearson correlation of every pair of number columns, over the rows that have both."""
    made = df.sparkSession.createDataFrame([], SCHEMA)
    clean = df.select(*[_number(df, c).alias(f"y{i}") for i, c in enumerate(numbers)])
    pairs = list(combinations(range(len(numbers)), 2))
    for start in range(0, len(pairs), block):
        sums, rows = [], []
        for i, j in pairs[start : start + block]:
            x, y, own = F.col(f"y{i}"), F.col(f"y{j}"), f"{i}_{j}"
            sums += [F.regr_count(y, x).alias(f"n{own}"), F.regr_sxy(y, x).alias(f"sxy{own}")]
            sums += [F.regr_sxx(y, x).alias(f"sxx{own}"), F.regr_syy(y, x).alias(f"syy{own}")]
            n, sxy, sxx, syy = (F.col(f"{s}{own}") for s in ("n", "sxy", "sxx", "syy"))
            share = F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), (sxy / sxx) * (sxy / syy)))
            rows.append(F.struct(F.lit(numbers[i]), F.lit(numbers[j]), F.lit("scatter"), n.alias("n"), share.alias("share")))
        made = made.unionAll(clean.agg(*sums).select(F.inline(F.array(*rows))))
    return made


def group_pairs(df: DataFrame, groups: list[str], numbers: list[str]) -> DataFrame:
    """How much of each number's variance the values of each grouping column explain, adjusted for their count.

    One scan counts and sums every number per grouping column and value; only
    these sums are combined further, so neither a frequent value nor a column
    with many values gathers rows in one task.
    """
    spark = df.sparkSession
    if not groups or not numbers:
        return spark.createDataFrame([], SCHEMA)
    means = df.agg(*[F.avg(_number(df, c)) for c in numbers]).first()
    # Numbers are taken from their column's mean, which keeps the sums of squares exact enough.
    centred = [(_number(df, c) - F.lit(m or 0.0)).alias(f"y{j}") for j, (c, m) in enumerate(zip(numbers, means))]

    def key(name: str) -> Column:
        text = quoted(name).cast("string")
        return F.when(F.octet_length(text) > LONGEST_KEY, F.sha2(text, 256)).otherwise(text)

    keys = F.array(*[F.struct(F.lit(i).alias("i"), key(c).alias("x")) for i, c in enumerate(groups)])
    rows = df.select(*centred, F.inline(keys)).filter(F.col("x").isNotNull())
    each, total, out = [], [], []
    for j, name in enumerate(numbers):
        y, n, mean = F.col(f"y{j}"), F.col(f"n{j}"), F.col(f"m{j}")
        each += [F.count(y).alias(f"n{j}"), F.avg(y).alias(f"m{j}"), F.var_pop(y).alias(f"v{j}")]
        each += [F.min(y).alias(f"low{j}"), F.max(y).alias(f"high{j}")]
        total += [F.sum(n).alias(f"n{j}"), F.count_if(n > 0).alias(f"k{j}"), F.sum(n * F.col(f"v{j}")).alias(f"w{j}")]
        total += [F.sum(n * mean).alias(f"s{j}"), F.sum(n * mean * mean).alias(f"q{j}")]
        total += [(F.max(f"high{j}") > F.min(f"low{j}")).alias(f"varies{j}")]
        k, within, s, q = (F.col(f"{c}{j}") for c in "kwsq")
        spread = within + q - s * s / n
        left = F.try_divide(F.try_divide(within, n - k), F.try_divide(spread, n - 1))
        out.append(F.struct(F.lit(name).alias("y"), n.alias("n"), F.when(F.col(f"varies{j}"), 1 - left).alias("share")))
    found = rows.groupBy("i", "x").agg(*each).groupBy("i").agg(*total).select("i", F.inline(F.array(*out)))
    named = spark.createDataFrame(
        [(i, x, y) for i, x in enumerate(groups) for y in numbers], "i int, column_x string, y string"
    )
    share = F.when(F.col("share").isNotNull(), F.greatest(F.lit(0.0), "share"))
    return named.join(found, ["i", "y"], "left").select(
        "column_x", F.col("y").alias("column_y"), F.lit("box").alias("chart"), F.coalesce("n", F.lit(0)).alias("n"),
        share.alias("strength"),
    )


def suggest_charts(df: DataFrame) -> DataFrame:
    """Every pair of columns worth a scatter or box plot, strongest first.

    Output: ``(column_x, column_y, chart, n, strength, position)``. ``n`` counts the
    rows with both values, finite ones for numbers. ``strength`` lies between 0 and
    1; it is null where a number does not vary or each value has a single row.
    """
    kinds = {r.column_name: r.kind for r in infer_column_kinds(df).collect()}  # one row for each column
    numbers = [c for c in df.columns if kinds[c] == "number"]
    groups = [c for c in df.columns if kinds[c] in ("category", "boolean")]
    made = number_pairs(df, numbers).unionAll(group_pairs(df, groups, numbers))
    order = Window.orderBy(F.desc_nulls_last("strength"), "column_x", "column_y")  # one row for each pair of columns
    return made.withColumn("position", F.row_number().over(order))
