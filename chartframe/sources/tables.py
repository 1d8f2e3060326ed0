"""Tables by name or by file extension, and an inventory of stored datasets."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.values import quoted

MISSING_TOKENS = (
    # The missing-value spellings recognized in uploaded text cells (pandas' defaults).
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


LONG_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def table_path(base_dir: str, name: str) -> str:
    """Where a named dataset is stored below ``base_dir``: ``<name>.parquet``."""
    if "://" in base_dir:
        return f"{base_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored Parquet dataset (one file or a folder of files with one schema)."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet rows unchanged; filters and projections reach the scan."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Headed delimited text as typed columns, missing-value tokens as null.

    Quoted fields may hold separators, doubled quotes and line breaks. Types
    come from the values, see :func:`typed_columns`.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", _charset(encoding))
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    return typed_columns(df.select(*[F.when(~quoted(c).isin(*MISSING_TOKENS), quoted(c)).alias(c) for c in df.columns]))


def typed_columns(df: DataFrame) -> DataFrame:
    """Text columns cast to the narrowest type that holds every value: bigint, double, boolean or string.

    One aggregation over the table decides for all columns; a column without
    values is double.
    """
    tests = []
    for i, name in enumerate(df.columns):
        v = quoted(name)
        tests += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(LONG_TEXT) & v.try_cast("bigint").isNotNull()).alias(f"bigint{i}"),
            F.count_if(v.rlike(DOUBLE_TEXT)).alias(f"double{i}"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"boolean{i}"),
        ]
    if not tests:
        return df
    counts = df.agg(*tests).first()

    def kind(i: int) -> str:
        if counts[f"n{i}"] == 0:
            return "double"
        fits = (k for k in ("bigint", "double", "boolean") if counts[f"{k}{i}"] == counts[f"n{i}"])
        return next(fits, "string")

    return df.select(*[quoted(name).cast(kind(i)).alias(name) for i, name in enumerate(df.columns)])


def scan_tsv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    return scan_csv(spark, path, encoding, sep="\t")


def scan_json(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A JSON array of records (or JSON Lines) as rows."""
    return spark.read.option("multiLine", True).option("encoding", _charset(encoding)).json(path)


def read_table(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Pick the reader from the lower-cased extension; unknown extensions are rejected."""
    ext = path.rsplit(".", 1)[-1].lower() if "." in os.path.basename(path.rstrip("/")) else ""
    if ext == "csv":
        return scan_csv(spark, path, encoding)
    if ext == "tsv":
        return scan_tsv(spark, path, encoding)
    if ext == "json":
        return scan_json(spark, path, encoding)
    if ext == "parquet":
        return scan_parquet(spark, path)
    if ext == "xlsx":
        from chartframe.sources.files import read_workbook

        return read_workbook(spark, path)
    if ext in ("feather", "arrow"):
        from chartframe.sources.feather import scan_feather

        return scan_feather(spark, path)
    raise ValueError(f"unsupported file type: {ext or '(none)'}")


def _charset(encoding: str) -> str:
    e = (encoding or "UTF-8").strip().lower().replace("_", "-")
    if e in ("latin1", "latin-1", "iso8859-1", "iso-8859-1", "l1"):
        return "ISO-8859-1"
    return encoding


def dataset_inventory(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Name, row count, column count and column names of each named table.

    Each table is one counting scan (Parquet answers it from footers); the
    per-table rows are unioned.
    """
    parts = []
    for name, df in datasets.items():
        cols = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("dataset"),
                F.col("n_rows"),
                F.lit(len(df.columns)).alias("n_columns"),
                cols.alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
