"""Jobs over the uploaded files table: loading, header census, cell scans, types and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.session import fresh_dir, output_dir
from chartframe.sources import uploads as U
from chartframe.sources.tables import load_table

# Reference SQL (DuckDB): uploads grouped by identical bytes.
DUPLICATE_UPLOAD_GROUPS_SQL = """
SELECT min(file_id) AS first_file_id, list(file_id ORDER BY file_id) AS file_ids,
       count(*)::BIGINT AS n_files, any_value(octet_length(content))::BIGINT AS n_bytes
FROM uploaded_files GROUP BY content HAVING count(*) >= 2
"""


def parsed_uploads(spark: SparkSession, base_dir: str, formats: Sequence[str] | None = None) -> DataFrame:
    """Every uploaded file (of ``formats``) decoded once and written as Parquet below the work folder.

    Later steps read the written table, so the Python decoding runs once per
    job and the lineage is cut at a table that survives executor loss.
    """
    path = fresh_dir(spark, "parsed-uploads")
    U.parse_uploads(load_table(spark, base_dir, "uploaded_files"), formats).write.parquet(path)
    return spark.read.parquet(path)


def ingest_parsed(parsed: DataFrame, out: str) -> DataFrame:
    """Write each loaded file's cells as its own partition, the rejects and the report; return the report.

    Tables: ``<out>/tables/file_id=<id>/`` holds one file's cells as text
    (``row_no, ordinal, column_name, value``, missing-value tokens as null; a
    file without data rows has its columns with a null ``row_no``);
    ``<out>/rejects`` lists unsupported, empty and unreadable files with their
    status; ``<out>/report`` has one row per file. Reruns replace all three.
    """
    spark = parsed.sparkSession
    report = U.load_report(parsed)
    U.write_tables(parsed, f"{out}/tables")
    report.filter(F.col("status") != "loaded").select("file_id", "file_name", "format", "status").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejects")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def ingest_uploads(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Load every uploaded file into its own table and report per file whether it loaded."""
    out = out_path or output_dir(spark, "ingest_uploads", base_dir)
    return ingest_parsed(parsed_uploads(spark, base_dir), out)


def extract_file_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header names of every CSV, JSON and XLSX upload, or an error row per file."""
    return U.header_census(parsed_uploads(spark, base_dir))


def scan_csv_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded CSV upload as one long table of cells."""
    return U.table_cells(parsed_uploads(spark, base_dir, ("csv",)))


def scan_tsv_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded tab-separated upload as one long table of cells."""
    return U.table_cells(parsed_uploads(spark, base_dir, ("tsv",)))


def scan_xlsx_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first sheet of every workbook upload as one long table of cells."""
    return U.table_cells(parsed_uploads(spark, base_dir, ("xlsx",)))


def scan_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON upload that parses, as one long table of record fields."""
    return U.json_cells(parsed_uploads(spark, base_dir, ("json",)))


def infer_upload_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type of every column of every loaded CSV and TSV upload."""
    return U.infer_cell_types(U.table_cells(parsed_uploads(spark, base_dir, ("csv", "tsv")), keep_empty=True))


def clean_upload_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe, distinct column names for every upload's header."""
    return U.clean_header_names(U.header_census(parsed_uploads(spark, base_dir)))


def profile_all_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, fill, cardinality and numeric range of every column of every loaded CSV upload."""
    parsed = parsed_uploads(spark, base_dir, ("csv",))
    return U.profile_cells(U.table_cells(parsed, keep_empty=True), U.load_report(parsed))


def duplicate_upload_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads whose bytes are identical.

    Files are grouped on a SHA-256 digest and the length of their bytes, so
    only 40 bytes per file cross the shuffle instead of the content.
    """
    files = load_table(spark, base_dir, "uploaded_files").select(
        "file_id", F.sha2(F.col("content"), 256).alias("_digest"), F.length("content").alias("_len")
    )
    groups = files.groupBy("_digest", "_len").agg(
        F.min("file_id").alias("first_file_id"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return groups.filter(F.col("n_files") >= 2).select(
        "first_file_id", "file_ids", "n_files", F.col("_len").cast("long").alias("n_bytes")
    )
