"""Uploads as files on storage: the same decoding as the uploaded-files table, read by path or glob."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.sources import uploads as U
from chartframe.sources.tables import typed_columns


def read_files(spark: SparkSession, path: str, glob: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """``file_id, file_name, encoding, content`` of the files under ``path``; file_id is a hash of the path."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.lit(encoding).alias("encoding"),
        "content",
        "path",
    )


def extract_columns(spark: SparkSession, path: str, glob: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Header census ``(path, ordinal, column_name, error)`` of CSV, JSON and XLSX files on storage."""
    files = read_files(spark, path, glob, encoding)
    census = U.header_census(U.parse_uploads(files))
    return census.join(files.select("file_id", "path"), "file_id").select("path", "ordinal", "column_name", "error")


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of one workbook as a table, its first row as the header and types from the values.

    A column without a name, or with an earlier column's, is named after its
    place. A damaged workbook raises ``ValueError``.
    """
    book = U.parse_uploads(read_files(spark, path))
    found = book.select("status", "header").first()
    if found is None or found.status != "loaded":
        raise ValueError(f"cannot read the workbook {path}")
    names: list[str] = []
    for i, name in enumerate(found.header):
        names.append(f"{name or 'column'}_{i + 1}" if not name or name in names else name)
    rows = book.select(F.explode("rows").alias("row"))
    return typed_columns(rows.select(*[U.null_tokens(F.get("row", F.lit(i))).alias(n) for i, n in enumerate(names)]))


def scan_xlsx(spark: SparkSession, path: str, schema: T.StructType | str, glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook under ``path`` as one table of ``schema``.

    Cells are matched to the schema's columns by header name; text cells are
    cast to the schema's types with ``try_cast`` (a cell that does not convert
    is null). The pivot values are the schema's column names, a bounded list.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = read_files(spark, path, glob)
    cells = U.table_cells(U.parse_uploads(files), ("xlsx",))
    names = [f.name for f in schema.fields]
    wide = cells.filter(F.col("column_name").isin(*names)).groupBy("file_id", "row_no").pivot("column_name", names).agg(
        F.first("value")
    )
    return wide.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
