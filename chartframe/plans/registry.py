"""The registry of live uploaded files, built from upload, rename and delete events.

A file is live when it has an upload event and no delete event (deletes are
final). Its name comes from its last upload or rename event, ordered by event
time and then event id, so the order and lateness of delivery do not matter.
Repeated deliveries of one event are identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ("file_id", "file_name", "uploaded_at", "last_event_at", "n_renames")


def file_summaries(events: DataFrame, distinct_renames: bool = True) -> DataFrame:
    """Per file: upload and delete flags, last name, first upload, last event and renames.

    With ``distinct_renames`` the renames are counted as distinct event ids
    (for input that may hold repeated deliveries); otherwise as a set of ids,
    which a streaming aggregation can keep in its state.
    """
    act = F.lower(F.col("action"))
    named = F.when(act.isin("upload", "rename"), F.struct("event_at", "event_id", "file_name"))
    renames = (
        F.count_distinct(F.when(act == "rename", F.col("event_id"))).alias("n_renames")
        if distinct_renames
        else F.collect_set(F.when(act == "rename", F.col("event_id"))).alias("rename_ids")
    )
    return events.groupBy("file_id").agg(
        F.max(act == "upload").alias("has_upload"),
        F.max(act == "delete").alias("deleted"),
        F.max(named).alias("last_named"),
        F.min(F.when(act == "upload", F.col("event_at"))).alias("uploaded_at"),
        F.max("event_at").alias("last_event_at"),
        renames,
    )


def registry_rows(summaries: DataFrame) -> DataFrame:
    """The registry columns of the live files among ``summaries``."""
    n = F.col("n_renames") if "n_renames" in summaries.columns else F.size("rename_ids")
    live = summaries.filter(F.col("has_upload") & ~F.col("deleted"))
    return live.select(
        "file_id",
        F.col("last_named.file_name").alias("file_name"),
        "uploaded_at",
        "last_event_at",
        n.cast("long").alias("n_renames"),
    )


def gone_files(summaries: DataFrame) -> DataFrame:
    """Files among ``summaries`` that are not live (deleted, or never uploaded)."""
    return summaries.filter(~(F.col("has_upload") & ~F.col("deleted"))).select("file_id")
