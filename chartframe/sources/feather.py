"""Reading a folder of Feather (Arrow IPC) files as one table.

Spark lists the files and hands each file's bytes to a task, which decodes it
with pyarrow and streams its record batches back as Arrow. The schema is taken
from the first file (in path order) by a one-row job, so the driver only ever
sees a schema.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


def _read(content: bytes) -> pa.Table:
    buf = pa.py_buffer(content)
    try:
        return ipc.open_file(buf).read_all()
    except pa.ArrowInvalid:
        return ipc.open_stream(buf).read_all()


def _schema_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content").to_pylist():
            schema = _read(content).schema
            yield pa.RecordBatch.from_pydict({"schema": [schema.serialize().to_pybytes()]})


def _files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def scan_feather(spark: SparkSession, folder: str, glob: str = "*.feather") -> DataFrame:
    """All rows of the Feather files in ``folder`` with the first file's schema."""
    files = _files(spark, folder, glob)
    first = files.select(F.min("path")).first()[0]
    if first is None:
        raise ValueError(f"no files matching {glob!r} in {folder}")
    raw = files.filter(F.col("path") == first).select("content").mapInArrow(_schema_batches, "schema binary").first()[0]
    arrow_schema = ipc.read_schema(pa.py_buffer(raw))
    spark_schema = from_arrow_schema(arrow_schema)
    names = arrow_schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                table = _read(content).select(names).cast(arrow_schema)
                yield from table.to_batches()

    return files.select("content").mapInArrow(decode, spark_schema)
