"""Loading uploads into their own tables as they arrive.

Each batch of new files is decoded once and persisted; its loaded files are
written as their own partitions of the tables folder (a dynamic overwrite by
file_id), and its report and rejects rows under the batch id. A replayed batch
rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.sources import uploads as U
from chartframe.streaming.sources import UPLOADED_FILES_SCHEMA, read_written, run_available, stream_parquet

REPORT_SCHEMA = "file_id bigint, file_name string, format string, status string, n_rows bigint, n_columns int"


def write_batch(parsed: DataFrame, out: str, batch_id: int) -> None:
    report = U.load_report(parsed)
    U.write_tables(parsed, f"{out}/tables", "dynamic")
    tagged = report.withColumn("batch_id", F.lit(batch_id))
    for name, rows in (("report", tagged), ("rejects", tagged.filter(F.col("status") != "loaded"))):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            f"{out}/{name}"
        )


def run_ingest_uploads(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load every upload not yet seen and return the per-file load report."""
    files = stream_parquet(spark, source, UPLOADED_FILES_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = U.parse_uploads(batch).persist()
        write_batch(parsed, out, batch_id)
        parsed.unpersist()

    query = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    run_available(query)
    return read_written(spark, f"{out}/report", REPORT_SCHEMA)
