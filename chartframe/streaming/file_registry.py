"""The live-file registry kept current from the file event stream.

The stream aggregates per file with functions that a repeated delivery cannot
change (flags, minimum, maximum, and the set of rename event ids), so no
separate de-duplication state is needed. In update mode each batch emits the
changed files with their full summaries; the sink upserts live files and
deletes the rest by file_id, which is idempotent under replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from chartframe.plans.registry import file_summaries, gone_files, registry_rows

REGISTRY_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, last_event_at timestamp_ntz, n_renames bigint"
)
