"""Goal rows written once per model reply as goal replies arrive.

Normalizing a reply depends on that reply alone, so the stream is stateless.
Each batch's rows are written to the goals table under their batch id with a
dynamic partition overwrite: a replayed batch rewrites its own partition and
nothing else, so every reply's goals are stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.plans.replies import normalize_goals
from chartframe.streaming.sources import MODEL_REPLIES_SCHEMA, read_written, run_available, stream_parquet

GOALS_SCHEMA = (
    "reply_id bigint, position int, goal_index int, question string, rationale string, "
    "suggested_chart string, source string"
)


def run_parse_goals(
    spark: SparkSession,
    source: str,
    goals_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Normalize every goal reply not yet seen into the goals table and return the table."""
    replies = stream_parquet(spark, source, MODEL_REPLIES_SCHEMA, max_files_per_trigger)
    goals = normalize_goals(replies.filter(F.col("kind") == "goals"), "reply_id", "reply", "questions")

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(goals_path)
        )

    query = (
        goals.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_written(spark, goals_path, GOALS_SCHEMA)
