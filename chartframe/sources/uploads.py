"""Uploaded files held as bytes in a table, read with Spark.

Each file is decoded once inside a Spark task (``mapInArrow`` over the file
table, one small file per row). The result is a table of parsed files with the
header and the data rows or JSON records as arrays; everything after that
(cell tables, load reports, header census, type inference, profiles) is plain
DataFrame work on that table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.operators.prepare import clean_column_name_expr
from chartframe.sources.tables import DOUBLE_TEXT, LONG_TEXT, MISSING_TOKENS
from chartframe.sources.upload_files import parse_upload

PARSED_SCHEMA = (
    "file_id bigint, file_name string, format string, status string, header array<string>, "
    "rows array<array<string>>, records array<array<struct<key:string,value:string>>>"
)


_ROWS, _FIELD = pa.list_(pa.list_(pa.string())), pa.struct([("key", pa.string()), ("value", pa.string())])
_PARSED = pa.schema(
    [("file_id", pa.int64())]
    + [(name, pa.string()) for name in ("file_name", "format", "status")]
    + [("header", pa.list_(pa.string())), ("rows", _ROWS), ("records", pa.list_(pa.list_(_FIELD)))]
)
#: Bytes of uploads whose decoded cells a task holds at once; a larger file is held alone.
HELD_BYTES = 1 << 20


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, held = [], 0

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PARSED)], schema=_PARSED)

    for batch in batches:
        for fid, name, enc, content in zip(*(batch.column(k) for k in ("file_id", "file_name", "encoding", "content"))):
            data = content.as_py() or b""
            if out and held + len(data) > HELD_BYTES:
                yield made()
                out, held = [], 0
            p = parse_upload(name.as_py(), enc.as_py(), data)
            out.append((fid.as_py(), name.as_py(), p.format, p.status, p.header, p.rows, p.records))
            held += len(data)
    if out:
        yield made()


def parse_uploads(files: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """One row per uploaded file: format, status, header and rows (or JSON records).

    ``files`` needs ``file_id, file_name, encoding, content``. Status is
    'loaded', 'empty', 'unreadable' or 'unsupported'. With ``formats`` only
    files with those extensions are read, chosen before any byte is decoded.
    """
    if formats is not None:
        files = files.filter(F.lower(F.regexp_extract("file_name", r"(?s)\.([^.]*)\z", 1)).isin(*formats))
    return files.select("file_id", "file_name", "encoding", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def null_tokens(c: Column) -> Column:
    """Null when the whole text is one of the missing-value tokens (exact, no trimming)."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def load_report(parsed: DataFrame) -> DataFrame:
    """``(file_id, file_name, format, status, n_rows, n_columns)``; counts only for loaded files."""
    loaded = F.col("status") == "loaded"
    n_rows = F.when(F.col("format") == "json", F.size("records")).otherwise(F.size("rows"))
    return parsed.select(
        "file_id",
        "file_name",
        "format",
        "status",
        F.when(loaded, n_rows.cast("long")).alias("n_rows"),
        F.when(loaded, F.size("header")).cast("int").alias("n_columns"),
    )


def table_cells(
    parsed: DataFrame, formats: Sequence[str] = ("csv", "tsv", "xlsx"), keep_empty: bool = False
) -> DataFrame:
    """``(file_id, row_no, ordinal, column_name, value)`` of every loaded tabular file.

    Missing-value tokens become null; a row shorter than the header gives null
    for the missing fields. With ``keep_empty`` the columns of a file without
    data rows appear once, with a null ``row_no`` and value.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    files = parsed.filter((F.col("status") == "loaded") & F.col("format").isin(*formats))
    rows = files.select("file_id", "header", explode("rows").alias("_r", "_row"))
    cells = rows.select(
        "file_id",
        (F.col("_r") + 1).cast("long").alias("row_no"),
        "_row",
        F.posexplode("header").alias("_c", "column_name"),
    )
    return cells.select(
        "file_id",
        "row_no",
        (F.col("_c") + 1).cast("int").alias("ordinal"),
        "column_name",
        null_tokens(F.get(F.col("_row"), F.col("_c"))).alias("value"),
    )


def json_cells(parsed: DataFrame) -> DataFrame:
    """``(file_id, record_no, ordinal, key, value)`` of every JSON file that parses."""
    files = parsed.filter((F.col("format") == "json") & F.col("records").isNotNull())
    recs = files.select("file_id", F.posexplode("records").alias("_r", "_rec"))
    fields = recs.select("file_id", "_r", F.posexplode("_rec").alias("_k", "_kv"))
    return fields.select(
        "file_id",
        (F.col("_r") + 1).cast("long").alias("record_no"),
        (F.col("_k") + 1).cast("int").alias("ordinal"),
        F.col("_kv.key").alias("key"),
        F.col("_kv.value").alias("value"),
    )


def column_names() -> Column:
    """All columns of a parsed file: its header, or every key of its JSON records in order of appearance."""
    keys = F.array_distinct(F.flatten(F.transform("records", lambda record: record["key"])))
    return F.when(F.col("format") == "json", keys).otherwise(F.col("header"))


def row_cells(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``table_cells`` of every loaded file, where each record of a JSON file is a row.

    A JSON key is the same column in all records, wherever it stands in them; a
    record has no cell for a key that it lacks, and the last value of one that it
    repeats. With ``keep_empty`` a JSON file without any fields has one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode

    def last(record: Column) -> Column:
        return F.filter(
            record,
            lambda field, i: ~F.exists(
                F.slice(record, i + 2, F.size(record)), lambda later: later["key"] == field["key"]
            ),
        )

    files = parsed.filter((F.col("status") == "loaded") & (F.col("format") == "json"))
    records = files.select("file_id", column_names().alias("_names"), explode("records").alias("_r", "_record"))
    fields = records.select("file_id", "_names", "_r", explode(last(F.col("_record"))).alias("_k", "_field"))
    rows = fields.select(
        "file_id",
        (F.col("_r") + 1).cast("long").alias("row_no"),
        F.array_position("_names", F.col("_field.key")).cast("int").alias("ordinal"),
        F.col("_field.key").alias("column_name"),
        null_tokens(F.col("_field.value")).alias("value"),
    )
    return table_cells(parsed, keep_empty=keep_empty).unionByName(rows)


def write_tables(parsed: DataFrame, path: str, mode: str = "static") -> None:
    """Write the cells of every loaded file to ``<path>/file_id=<id>/``.

    A file without data rows has its columns with a null ``row_no``. With
    ``mode`` 'dynamic' other files' tables below ``path`` stay.
    """
    (
        row_cells(parsed, keep_empty=True)
        .repartitionByRange("file_id")
        .sortWithinPartitions("file_id", "row_no", "ordinal")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("file_id")
        .parquet(path)
    )


def header_census(parsed: DataFrame, formats: Sequence[str] = ("csv", "json", "xlsx")) -> DataFrame:
    """``(file_id, ordinal, column_name, error)``: header names, or one error row per file.

    Errors: 'unsupported' for other formats, 'empty' for no bytes or a JSON
    array without records, 'unreadable' for files that cannot be read.
    """
    supported = F.col("format").isin(*formats)
    error = (
        F.when(~supported, F.lit("unsupported"))
        .when(
            F.col("status") == "loaded",
            F.when((F.col("format") == "json") & (F.size("records") == 0), F.lit("empty")),
        )
        .otherwise(F.col("status"))
    )
    tagged = parsed.select("file_id", "header", error.alias("error"))
    names = tagged.filter(F.col("error").isNull()).select(
        "file_id", F.posexplode("header").alias("_c", "column_name"), "error"
    )
    named = names.select("file_id", (F.col("_c") + 1).cast("int").alias("ordinal"), "column_name", "error")
    errors = tagged.filter(F.col("error").isNotNull()).select(
        "file_id", F.lit(None).cast("int").alias("ordinal"), F.lit(None).cast("string").alias("column_name"), "error"
    )
    return named.unionByName(errors)


def infer_cell_types(cells: DataFrame) -> DataFrame:
    """``(file_id, ordinal, column_name, inferred_type)`` from the non-null cell texts of each column.

    'long' when every value is an integer within 64 bits, else 'double' when
    every value is a decimal or scientific number, else 'boolean' when every
    value is true or false in any case, else 'string'; 'double' without values.
    """
    v = F.col("value")
    stats = cells.groupBy("file_id", "ordinal").agg(
        F.first("column_name").alias("column_name"),
        F.count(v).alias("_n"),
        F.count_if(v.rlike(LONG_TEXT) & v.try_cast("bigint").isNotNull()).alias("_long"),
        F.count_if(v.rlike(DOUBLE_TEXT)).alias("_double"),
        F.count_if(F.lower(v).isin("true", "false")).alias("_bool"),
    )
    return stats.select("file_id", "ordinal", "column_name", _type_rule().alias("inferred_type"))


def _type_rule() -> Column:
    n = F.col("_n")
    return (
        F.when(n == 0, F.lit("double"))
        .when(F.col("_long") == n, F.lit("long"))
        .when(F.col("_double") == n, F.lit("double"))
        .when(F.col("_bool") == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def profile_cells(cells: DataFrame, report: DataFrame) -> DataFrame:
    """Per file and column: inferred type, row and value counts, distinct texts, numeric range."""
    v = F.col("value")
    num = v.try_cast("double")
    stats = cells.groupBy("file_id", "ordinal").agg(
        F.first("column_name").alias("column_name"),
        F.count(v).alias("_n"),
        F.count_if(v.rlike(LONG_TEXT) & v.try_cast("bigint").isNotNull()).alias("_long"),
        F.count_if(v.rlike(DOUBLE_TEXT)).alias("_double"),
        F.count_if(F.lower(v).isin("true", "false")).alias("_bool"),
        F.count_distinct(v).alias("num_unique_values"),
        F.min(F.when(v.rlike(DOUBLE_TEXT), num)).alias("_min"),
        F.max(F.when(v.rlike(DOUBLE_TEXT), num)).alias("_max"),
    )
    typed = stats.select("*", _type_rule().alias("inferred_type"))
    numeric = F.col("inferred_type").isin("long", "double")
    return typed.join(report.select("file_id", "n_rows"), "file_id").select(
        "file_id",
        "ordinal",
        "column_name",
        "inferred_type",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("_n").cast("long").alias("n_values"),
        F.col("num_unique_values").cast("long"),
        F.when(numeric, F.col("_min")).alias("min_value"),
        F.when(numeric, F.col("_max")).alias("max_value"),
    )


def clean_header_names(census: DataFrame) -> DataFrame:
    """``(file_id, ordinal, column_name, clean_name)``: safe names, distinct ignoring case within a file.

    Each character outside ASCII letters, digits and underscore becomes an
    underscore. In ordinal order, a name equal ignoring case to an earlier one
    gets the smallest free suffix _2, _3, ... Each file's header is one small
    array, folded with a higher-order function.
    """
    heads = census.filter(F.col("error").isNull()).select(
        "file_id", "ordinal", "column_name", clean_column_name_expr(F.col("column_name")).alias("_base")
    )
    per_file = heads.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "_base"))).alias("_cols")
    )
    init = F.struct(
        F.array().cast("array<string>").alias("taken"),
        F.array().cast("array<struct<ordinal:int,column_name:string,clean_name:string>>").alias("out"),
    )

    def step(acc: Column, c: Column) -> Column:
        base = c["_base"]
        taken = acc["taken"]
        n = F.size(taken) + 2
        free = F.filter(
            F.sequence(F.lit(2), n),
            lambda k: ~F.array_contains(taken, F.lower(F.concat(base, F.lit("_"), k.cast("string")))),
        )
        name = F.when(~F.array_contains(taken, F.lower(base)), base).otherwise(
            F.concat(base, F.lit("_"), F.element_at(free, 1).cast("string"))
        )
        return F.struct(
            F.array_append(taken, F.lower(name)).alias("taken"),
            F.array_append(
                acc["out"],
                F.struct(
                    c["ordinal"].alias("ordinal"), c["column_name"].alias("column_name"), name.alias("clean_name")
                ),
            ).alias("out"),
        )

    folded = per_file.select("file_id", F.aggregate("_cols", init, step)["out"].alias("_out"))
    return folded.select("file_id", F.inline("_out"))
