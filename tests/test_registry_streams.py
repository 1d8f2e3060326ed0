import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chartframe.jobs.registry_jobs import FILE_REGISTRY_CURRENT_SQL, LATEST_SPEC_PER_GOAL_SQL
from chartframe.plans.registry import file_summaries, gone_files, registry_rows
from chartframe.streaming.goals import run_parse_goals
from chartframe.streaming.ingest import run_ingest_uploads
from tests.helpers import assert_same_rows


def write_table(table, name):
    """Write test input the way the service stores it: microsecond timestamps without a zone."""
    pq.write_table(table, name, coerce_timestamps="us", allow_truncated_timestamps=True)


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up file events: a twice-delivered upload, a late rename, a delete before a late upload,
# upper-case actions and a delete for a file that was never uploaded.
EVENTS = [
    (1, 10, "upload", "a.csv", t(1), t(1)),
    (1, 10, "upload", "a.csv", t(1), t(1)),
    (2, 10, "rename", "b.csv", t(3), t(9)),
    (3, 10, "RENAME", "c.csv", t(2), t(3)),
    (4, 11, "upload", "x.csv", t(2), t(2)),
    (5, 11, "delete", None, t(4), t(4)),
    (6, 12, "delete", None, t(1), t(1)),
    (7, 12, "Upload", "late.csv", t(5), t(8)),
    (8, 13, "delete", None, t(2), t(2)),
    (9, 14, "UPLOAD", "d.csv", t(2), t(2)),
    (10, 14, "rename", "e.csv", t(2), t(5)),
    (10, 14, "rename", "e.csv", t(2), t(5)),
]
EVENT_SCHEMA = "event_id bigint, file_id bigint, action string, file_name string, event_at timestamp_ntz, received_at timestamp_ntz"
WANT = [
    (10, "b.csv", t(1), t(3), 2),
    (14, "e.csv", t(2), t(2), 1),
]


def test_registry_sql_matches(spark, duck):
    con = duckdb.connect()
    con.sql(f"CREATE TABLE file_events ({EVENT_SCHEMA.replace('bigint', 'BIGINT').replace('timestamp_ntz', 'TIMESTAMP')})")
    con.executemany("INSERT INTO file_events VALUES (?, ?, ?, ?, ?, ?)", EVENTS)
    assert_same_rows(con.sql(FILE_REGISTRY_CURRENT_SQL).fetchall(), WANT)


def write_parts(spark, rows, schema, folder, order_col, parts):
    """Split made-up rows into Parquet parts in arrival order, as a stream would receive them."""
    df = spark.createDataFrame(rows, schema).orderBy(order_col)
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [k * n // parts for k in range(parts + 1)]
    return [
        (os.path.join(folder, f"part-{k:03d}.parquet"), table.slice(bounds[k], bounds[k + 1] - bounds[k]))
        for k in range(parts)
    ]


def test_stream_goals_once_per_reply(spark, scratch, small_dir):
    replies = spark.read.parquet(os.path.join(small_dir, "model_replies.parquet"))
    src = os.path.join(scratch, "replies")
    pdf = replies.orderBy("created_at").toPandas()
    os.makedirs(src)
    half = len(pdf) // 2
    write_table(pa.Table.from_pandas(pdf.iloc[:half], preserve_index=False), os.path.join(src, "p0.parquet"))
    out, ck = os.path.join(scratch, "goals"), os.path.join(scratch, "ck")
    run_parse_goals(spark, src, out, ck)
    write_table(pa.Table.from_pandas(pdf.iloc[half:], preserve_index=False), os.path.join(src, "p1.parquet"))
    got = run_parse_goals(spark, src, out, ck)
    from chartframe.plans.replies import normalize_goals

    want = normalize_goals(replies.filter("kind = 'goals'"), "reply_id", "reply", "questions")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_stream_ingest_report(spark, scratch, small_dir):
    from chartframe.jobs.upload_jobs import ingest_parsed
    from chartframe.sources.uploads import parse_uploads

    files = spark.read.parquet(os.path.join(small_dir, "uploaded_files.parquet"))
    src = os.path.join(scratch, "uploads")
    pdf = files.orderBy("uploaded_at").toPandas()
    os.makedirs(src)
    half = len(pdf) // 2
    write_table(pa.Table.from_pandas(pdf.iloc[:half], preserve_index=False), os.path.join(src, "p0.parquet"))
    out, ck = os.path.join(scratch, "ingest"), os.path.join(scratch, "ck")
    run_ingest_uploads(spark, src, out, ck)
    write_table(pa.Table.from_pandas(pdf.iloc[half:], preserve_index=False), os.path.join(src, "p1.parquet"))
    got = run_ingest_uploads(spark, src, out, ck)
    want = ingest_parsed(parse_uploads(files), os.path.join(scratch, "batch"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    streamed = spark.read.parquet(os.path.join(out, "tables"))
    batch = spark.read.parquet(os.path.join(scratch, "batch", "tables"))
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
