"""Web archives (WARC 1.1) as a Spark data source: ``format("warc")`` reads and writes folders of them."""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary"
)
#: The record header behind each column.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
#: Bytes of archives that one task reads at least, if there are so many.
PER_TASK = 64 << 20
ROWS = 500
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@dataclass
class Archives(InputPartition):
    """Files for one task."""

    files: tuple[str, ...]


class WarcSource(DataSource):
    """Options: ``path``; for reading also ``payload`` (``false`` leaves all payloads null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended to a folder")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, Callable[[str], bool]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over conditions on header columns, so that payloads of other records are never decoded."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((name, f))
            else:
                yield f

    def partitions(self) -> Sequence[Archives]:
        """Whole files, small ones together."""
        system, folder = storage(self.path)
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        parts: list[list[str]] = []
        size = PER_TASK
        for info in sorted((i for i in found if re.search(r"\.warc(\.gz)?$", i.path)), key=lambda i: i.path):
            if size >= PER_TASK:
                parts.append([])
                size = 0
            parts[-1].append(info.path)
            size += info.size
        return [Archives(tuple(p)) for p in parts] or [Archives(())]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, rows = storage(self.path)[0], []
        schema = pa.schema(
            [(n, pa.string()) for n in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for path in partition.files:
            with system.open_input_stream(path, compression=None) as raw:
                data = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                for row in records(data, self.wanted, self.payload):
                    rows.append(row)
                    if len(rows) == ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def wanted(self, row: dict) -> bool:
        return all(holds(f, row[name]) for name, f in self.tests)


def holds(f: Filter, value: str | None) -> bool:
    """Whether a header's value meets a condition; null meets none."""
    if value is None:
        return False
    if isinstance(f, In):
        return value in f.value
    if isinstance(f, StringStartsWith):
        return value.startswith(f.value)
    return isinstance(f, IsNotNull) or value == f.value


def records(data: io.BufferedIOBase, wanted: Callable[[dict], bool], payload: bool = True) -> Iterator[dict]:
    """The wanted records of an archive. Headers are parsed first; the rest of other records is skipped."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = read_headers(data)
        left = int(headers.get("content-length", 0))
        row = {name: headers.get(header) for name, header in HEADERS.items()}
        row |= {k: re.sub("^<(urn:row:)?|>$", "", row[k]) for k in ("record_id", "refers_to") if row[k] is not None}
        if row["payload_digest"]:
            row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            http, start = {}, 0
            if headers.get("content-type", "").startswith("application/http"):
                block = io.BytesIO(data.read(min(left, 1 << 16)))
                block.readline()
                http, start = read_headers(block), block.tell()
                head = block.getvalue()
            else:
                head = b""
            left -= len(head)
            revisit = row["record_type"] == "revisit"
            row["payload_bytes"] = int(http["content-length"]) if revisit else len(head) - start + left
            row["payload"] = head[start:] + data.read(left) if payload and not revisit else None
            left = 0 if payload and not revisit else left
            yield row
        while left and (skipped := len(data.read(min(left, 1 << 20)))):
            left -= skipped


def read_headers(data: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, names in lower case."""
    found = {}
    while (line := data.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcWriter(DataSourceArrowWriter):
    """One compressed archive for each task; a file gets its final name once all tasks are done."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = storage(self.path)
        system.create_dir(folder, recursive=True)
        name = f"{folder}/{uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{name}.part", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(record(row), 4))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system = storage(self.path)[0]
        for message in filter(None, messages):
            system.move(f"{message.name}.part", message.name)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system = storage(self.path)[0]
        for message in filter(None, messages):
            system.delete_file(f"{message.name}.part")


@dataclass
class Written(WriterCommitMessage):
    """The final name of a task's archive."""

    name: str


def record(row: dict) -> bytes:
    """One record with the HTTP header of a page; a revisit has no payload of its own.

    ``payload_digest`` comes as hexadecimal SHA-1 and is written in base32.
    """
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <urn:row:{row['record_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {quote(row['target_uri'], safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:row:{row['refers_to']}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http.encode() + payload + b"\r\n\r\n"


def write_pages(
    pages: DataFrame, path: str, least: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> None:
    """Write a record for every row, its HTML in UTF-8 as payload; null counts as empty.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    smallest id is written in full and the others refer to it. Ids are
    integers; a null id counts as the largest and is written as ``none``. Of
    equal rows one is first.
    """
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.col(url_column).alias("target_uri"),
        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    known = rows.where(F.octet_length("payload") >= least).select("id", "digest").distinct()
    firsts = known.groupBy("digest").agg(F.min("id").alias("first"))
    known = known.join(firsts, "digest")
    again = F.row_number().over(Window.partitionBy("id", "digest").orderBy("target_uri"))
    marked = rows.join(known, ["id", "digest"], "left").withColumn("turn", again)
    full = F.col("first").isNull() | ((F.col("first") == F.col("id")) & (F.col("turn") == 1))
    pages.sparkSession.dataSource.register(WarcSource)
    marked.select(
        _named("id").alias("record_id"),
        F.when(full, "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        F.when(~full, _named("first")).alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(full, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def _named(column: str) -> Column:
    return F.when(F.col(column) < (1 << 63) - 1, F.col(column).cast("string")).otherwise("none")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below a folder; conditions on header columns are met while reading."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    return spark.read.format("warc").option("payload", str(payload)).load(path)
