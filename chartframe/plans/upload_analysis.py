"""Running chart specs against uploaded files, in one job across all uploads.

An uploaded file is held as a long table of text cells. A spec names a key
column and a measure column of its file; the cells of a row are brought together
once, and each spec takes its (key, measure) pairs from the rows of its own file. Measures
are read as numbers when the column's inferred type is long or double. All
specs of all files are grouped together on (spec, key); ordering and limits run
per spec over its groups, which are bounded by the rows of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.functions.values import finite_or_null
from chartframe.operators.order import within_limit

RESULT_COLUMNS = ("file_id", "spec_key", "position", "x", "value", "value_text", "error")


def _points(cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Each spec with the key, measure and sort value (``_x, _y, _s``) of every row of its file.

    Of several columns with one name, the first counts. Cells are dealt by file
    once; their rows meet the file's specs where they are.
    """
    row = F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "value")))
    rows = cells.repartition("file_id").groupBy("file_id", "row_no").agg(row.alias("_row"))

    def value(named: str) -> Column:
        return F.get(F.filter("_row", lambda cell: cell["column_name"] == F.col(named)), 0)["value"]

    return rows.join(specs, "file_id").select(
        *specs.columns, "row_no", value("x").alias("_x"), value("y").alias("_y"), value("_by").alias("_s")
    )


def run_specs_on_cells(cells: DataFrame, specs: DataFrame, types: DataFrame) -> DataFrame:
    """Chart data of every valid spec over its file's cells.

    ``specs``: ``file_id, spec_key, x, y, agg, sort_by, sort_order, limit`` (audited,
    errors removed). ``types``: ``file_id, column_name, inferred_type``. A spec
    that names no key, no measure to show, or a text measure for a mean, sum or
    median gives one row with its error.
    Output: ``file_id, spec_key, position, x, value, value_text, error``.
    """
    numeric = types.filter(F.col("inferred_type").isin("long", "double")).dropDuplicates(["file_id", "column_name"])
    y_types = numeric.select(
        F.col("file_id").alias("_yf"), F.col("column_name").alias("_yc"), F.lit(True).alias("_y_numeric")
    )
    x_types = numeric.select(
        F.col("file_id").alias("_xf"), F.col("column_name").alias("_xc"), F.lit(True).alias("_x_numeric")
    )
    s = specs.join(y_types, (F.col("file_id") == F.col("_yf")) & (F.col("y") == F.col("_yc")), "left")
    s = s.join(x_types, (F.col("file_id") == F.col("_xf")) & (F.col("x") == F.col("_xc")), "left")
    other = F.col("agg").isNull() & ~F.col("sort_by").isin(F.col("x"), F.col("y"))
    s = s.select(
        "file_id", "spec_key", "x", "y", "agg", "sort_by", "sort_order", "limit",
        F.when(other, F.col("sort_by")).alias("_by"),
        F.coalesce("_y_numeric", F.lit(False)).alias("_y_numeric"),
        F.coalesce("_x_numeric", F.lit(False)).alias("_x_numeric"),
    )
    error = (
        F.when(F.col("x").isNull(), F.lit("no key column to chart"))
        .when(F.col("y").isNull() & ~F.col("agg").eqNullSafe("count"), F.lit("no measure to chart"))
        .when(
            F.col("agg").isin("mean", "sum", "median") & ~F.col("_y_numeric"),
            F.concat(F.lit("aggregation "), F.col("agg"), F.lit(" needs a numeric measure")),
        )
    )
    s = s.withColumn("error", error)
    bad = s.filter(F.col("error").isNotNull())
    errors = bad.select(
        "file_id", "spec_key", F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("x"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("value_text"),
        "error",
    )
    good = s.filter(F.col("error").isNull()).drop("error")

    pairs = _points(cells, good).filter(F.col("_x").isNotNull())
    needs_y = F.col("y").isNotNull()
    pairs = pairs.filter(~needs_y | F.col("_y").isNotNull())
    y_num = F.when(F.col("_y_numeric"), F.col("_y").try_cast("double"))

    grouped_specs = F.col("agg").isNotNull()
    grouped = pairs.filter(grouped_specs).groupBy("spec_key", "_x").agg(
        F.first("agg").alias("agg"),
        F.first("_y_numeric").alias("_y_numeric"),
        F.count(F.lit(1)).alias("_count"),
        F.avg(y_num).alias("_mean"),
        F.sum(y_num).alias("_sum"),
        F.median(y_num).alias("_median"),
        F.max(y_num).alias("_max_num"),
        F.min(y_num).alias("_min_num"),
        F.max("_y").alias("_max_txt"),
        F.min("_y").alias("_min_txt"),
    )
    agg = F.col("agg")
    value = (
        F.when(agg == "count", F.col("_count").cast("double"))
        .when(agg == "mean", F.col("_mean"))
        .when(agg == "sum", F.col("_sum"))
        .when(agg == "median", F.col("_median"))
        .when(agg == "max", F.col("_max_num"))
        .when(agg == "min", F.col("_min_num"))
    )
    text = (
        F.when(agg == "max", F.when(F.col("_y_numeric"), F.col("_max_num").cast("string")).otherwise(F.col("_max_txt")))
        .when(agg == "min", F.when(F.col("_y_numeric"), F.col("_min_num").cast("string")).otherwise(F.col("_min_txt")))
        .otherwise(value.cast("string"))
    )
    points = grouped.select("spec_key", "_x", value.alias("_value"), text.alias("_value_text")).unionByName(
        pairs.filter(~grouped_specs).select(
            "spec_key", "_x", y_num.alias("_value"), F.col("_y").alias("_value_text"), "_s", "row_no"
        ),
        allowMissingColumns=True,
    )
    spec_cols = good.select("spec_key", "file_id", "x", "y", "agg", "sort_by", "sort_order", "limit", "_by", "_x_numeric")
    points = points.join(spec_cols, "spec_key")

    by_value = F.col("sort_by").isNotNull() & (F.col("sort_by") == F.col("y")) & (F.col("sort_by") != F.col("x"))
    desc = F.lower(F.coalesce(F.col("sort_order"), F.lit("asc"))).isin("desc", "descending")
    key_num = F.when(F.col("_x_numeric"), F.col("_x").try_cast("double"))
    v_num = F.when(~F.isnan(F.col("_value")), F.col("_value"))
    # A third column sorts its numbers before its other texts.
    by_other, s_num = F.col("_by").isNotNull(), F.col("_s").try_cast("double")
    sort_num = F.when(by_value, v_num).when(by_other, s_num).otherwise(key_num)
    sort_txt = (
        F.when(by_value, F.when(v_num.isNull() & F.col("_value").isNull(), F.col("_value_text")))
        .when(by_other, F.when(s_num.isNull(), F.col("_s")))
        .otherwise(F.when(key_num.isNull(), F.col("_x")))
    )
    w = Window.partitionBy("spec_key").orderBy(
        F.when(~desc, sort_num).asc_nulls_last(),
        F.when(~desc, sort_txt).asc_nulls_last(),
        F.when(desc, sort_num).desc_nulls_last(),
        F.when(desc, sort_txt).desc_nulls_last(),
        key_num.asc_nulls_last(),
        F.col("_x").asc_nulls_last(),
        "row_no",  # equal keys stay in the order of the file
    )
    ranked = points.select(
        "*",
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("spec_key")).alias("_n"),
    )
    limit = F.col("limit")
    kept = ranked.filter(within_limit(F.col("position"), F.col("_n"), limit))
    data = kept.select(
        "file_id", "spec_key", F.col("position").cast("long"), F.col("_x").alias("x"),
        finite_or_null(F.col("_value")).alias("value"), F.col("_value_text").alias("value_text"),
        F.lit(None).cast("string").alias("error"),
    )
    return data.unionByName(errors)
