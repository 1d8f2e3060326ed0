"""Analysis of uploaded files with the language model's recorded answers.

The service sends a file's profile to a hosted language model, which returns
personas, goals and a chart spec for each goal; a follow-up instruction brings
more of them. These jobs look the answers up in the table of recorded answers
and do all of the table work: load and profile every upload, audit each spec
against the file's own columns, and run the valid ones over the file's cells,
for all uploads in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions import json as J
from chartframe.jobs.upload_jobs import parsed_uploads
from chartframe.plans import answers as A
from chartframe.plans.dashboard import with_chart_defaults
from chartframe.plans.replies import audit_specs, parse_replies, parsed_reply
from chartframe.plans.upload_analysis import RESULT_COLUMNS, run_specs_on_cells
from chartframe.session import output_dir
from chartframe.sources import uploads as U
from chartframe.sources.tables import load_table


def _upload_tables(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells of every loaded upload, its column lists, and the type of each name's first column."""
    cells = U.row_cells(parsed, keep_empty=True).filter(F.col("column_name").isNotNull())
    columns = parsed.filter(F.col("status") == "loaded").select("file_id", U.column_names().alias("columns"))
    types = U.infer_cell_types(cells).groupBy("file_id", "column_name")
    types = types.agg(F.min_by("inferred_type", "ordinal").alias("inferred_type"))
    return cells, columns, types


def _run(specs: DataFrame, cells: DataFrame, columns: DataFrame, types: DataFrame) -> DataFrame:
    """Audit specs (``spec_key, file_id, spec_json``) against their file's columns and run the valid ones."""
    audited = audit_specs(
        specs.select("spec_key", "file_id", "spec_json"), columns, id_col="spec_key", dataset_col="file_id"
    ).join(specs.select("spec_key", "file_id", "limit_override"), "spec_key")
    audited = audited.withColumn("limit", F.coalesce("limit_override", "limit")).persist()
    valid = with_chart_defaults(audited.filter(F.col("error").isNull())).select(
        "file_id", "spec_key", "x", "y", "agg", "sort_by", "sort_order", "limit"
    )
    failed = audited.filter(F.col("error").isNotNull()).select(
        "file_id", "spec_key", F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("x"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("value_text"), "error",
    )
    return run_specs_on_cells(cells, valid, types).unionByName(failed).select(*RESULT_COLUMNS)


def _goals(spark: SparkSession, base_dir: str, parsed: DataFrame) -> DataFrame:
    """The goals of every loaded upload and of every instruction on one."""
    return A.answered_goals(
        parsed.filter(F.col("status") == "loaded"),
        load_table(spark, base_dir, "user_questions"),
        load_table(spark, base_dir, "model_answers"),
    )


def chart_goals(goals: DataFrame, answers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Chart data of every goal, or why it has none.

    Goals that share their number within a request share its spec, with the row
    limit that the first one's question names. A chart without data has one row
    of nulls.
    """
    cells, columns, types = _upload_tables(parsed)
    wanted = A.spec_requests(goals, answers).persist()
    first = F.min(F.struct("position", "file_id", "reply", "asked_limit"))
    specs = wanted.filter(F.col("answer_id").isNotNull()).groupBy(F.col("answer_id").alias("spec_key"))
    specs = specs.agg(first.alias("_first")).select(
        "spec_key", "_first.file_id", F.col("_first.reply").alias("spec_json"),
        F.col("_first.asked_limit").alias("limit_override"),
    )
    data = _run(specs, cells, columns, types).drop("file_id")
    goal = ["file_id", "question_id", "goal_index", "question", "suggested_chart", "source"]
    unanswered = F.when(F.col("answer_id").isNull(), "no usable chart spec from the model")
    charts = wanted.drop("position").join(data, F.col("answer_id") == F.col("spec_key"), "left").select(
        *goal, "position", "x", "value", "value_text", F.coalesce("error", unanswered).alias("error")
    )
    failed = goals.filter(F.col("source") == "error").select(*goal, F.lit("no usable goals from the model").alias("error"))
    return charts.unionByName(failed, allowMissingColumns=True)


def analyze_upload(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Chart data (or the error) of every goal that the model set for every loaded upload.

    Side tables below ``out_path``: ``profiles`` (every column of every loaded
    upload) and ``goals``.
    """
    out = out_path or output_dir(spark, "analyze_upload", base_dir)
    parsed = parsed_uploads(spark, base_dir)
    cells = U.row_cells(parsed, keep_empty=True).filter(F.col("column_name").isNotNull())
    U.profile_cells(cells, U.load_report(parsed)).write.mode("overwrite").parquet(f"{out}/profiles")
    goals = _goals(spark, base_dir, parsed).filter(F.col("question_id").isNull())
    goals.write.mode("overwrite").parquet(f"{out}/goals")
    goals = spark.read.parquet(f"{out}/goals")
    return chart_goals(goals, load_table(spark, base_dir, "model_answers"), parsed).drop("question_id")


def followup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data (or the error) of every goal of every logged instruction on a loaded upload.

    An instruction is split into its questions; a limit phrase in a goal's
    question ('top 10', 'first 3', ...) replaces the spec's own limit.
    """
    parsed = parsed_uploads(spark, base_dir)
    goals = _goals(spark, base_dir, parsed).filter(F.col("question_id").isNotNull())
    return chart_goals(goals, load_table(spark, base_dir, "model_answers"), parsed)


def generate_personas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who would care about each loaded upload, in the model's order; ``valid`` is false for files without an answer."""
    files = parsed_uploads(spark, base_dir).filter(F.col("status") == "loaded")
    answered = A.with_answer(A.automatic_requests(files), load_table(spark, base_dir, "model_answers"), "persona")
    return parse_replies(answered, "file_id", "reply", ["persona", "rationale"])


def generate_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's analysis goals for every loaded upload and every instruction on one."""
    return _goals(spark, base_dir, parsed_uploads(spark, base_dir))


def generate_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's chart spec for every goal, checked against the file's columns, with the limit its question names."""
    parsed = parsed_uploads(spark, base_dir)
    goals = _goals(spark, base_dir, parsed)
    wanted = A.spec_requests(goals, load_table(spark, base_dir, "model_answers"))
    wanted = wanted.withColumn("request", F.struct("file_id", "question_id", "position"))
    columns = parsed.filter(F.col("status") == "loaded").select("file_id", U.column_names().alias("columns"))
    answered = wanted.filter(F.col("answer_id").isNotNull()).select("request", "file_id", F.col("reply").alias("spec_json"))
    audited = audit_specs(answered, columns, id_col="request", dataset_col="file_id")
    # Requests are compared field by field, since an instruction's number may be null.
    audited = audited.withColumn("request", F.to_json("request"))
    goal = wanted.select(
        F.to_json("request").alias("request"), "file_id", "question_id", "goal_index", "question", "n_attempts",
        "answer_id", "asked_limit",
    )
    unanswered = F.when(F.col("answer_id").isNull(), "no usable chart spec from the model")
    return (
        goal.join(audited, "request", "left")
        .withColumn("limit", F.when(F.col("chart").isNotNull(), F.coalesce("asked_limit", "limit")))
        .withColumn("error", F.coalesce("error", unanswered))
        .drop("request", "asked_limit")
    )


def describe_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's description, semantic type of each column and short narrative for every loaded upload.

    A part without a usable answer is null.
    """
    answers = load_table(spark, base_dir, "model_answers")
    files = A.automatic_requests(parsed_uploads(spark, base_dir).filter(F.col("status") == "loaded"))
    told = A.with_answer(files, answers, "narrative").select("file_id", F.col("reply").alias("narrative"))
    summary = A.with_answer(files, answers, "summary").select("file_id", parsed_reply(F.col("reply")).alias("_v"))
    fields = F.transform(
        F.try_variant_get("_v", "$.fields", "array<variant>"),
        lambda f: F.struct(
            J.as_text(J.field(f, "column")).alias("column_name"),
            F.try_variant_get(f, "$.properties.semantic_type", "string").alias("semantic_type"),
        ),
    )
    described = summary.select(
        "file_id", J.as_text(J.field(F.col("_v"), "dataset_description")).alias("description"), fields.alias("columns")
    )
    return described.join(told, "file_id")


def reuse_spec_answers(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Spec requests that an earlier answer for the same columns and question can serve.

    The table below ``out_path`` maps column names and question to the spec.
    """
    out = out_path or output_dir(spark, "reuse_spec_answers", base_dir)
    parsed, answers = parsed_uploads(spark, base_dir), load_table(spark, base_dir, "model_answers")
    requests = A.spec_requests(_goals(spark, base_dir, parsed), answers)
    A.reusable_specs(requests, parsed, answers).write.mode("overwrite").parquet(f"{out}/specs")
    return spark.read.parquet(f"{out}/specs").drop("reply")
