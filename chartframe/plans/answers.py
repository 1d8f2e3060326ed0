"""Requests to the language model, answered from its recorded replies.

A request names a file, the user's instruction behind it (null for the
automatic analysis of an upload) and, for a chart spec, the goal. A bad reply
was asked for again, so a request can have several attempts: the first good one
counts. Requests that never got one keep a null answer, so that callers can
report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.functions import json as J
from chartframe.functions.text import extract_limit, split_questions_array, strip_whitespace
from chartframe.plans.replies import normalize_goals, parsed_reply

REQUEST = ("file_id", "question_id", "goal_index")


def is_good(kind: str, reply: Column) -> Column:
    """Whether a reply can be used: text for a narrative, an object for a summary or spec, else a list with entries."""
    value = parsed_reply(reply)
    if kind == "narrative":
        good = strip_whitespace(reply) != ""
    elif kind in ("summary", "spec"):
        good = J.is_object(value)
    else:
        needed = ("index", "question", "rationale") if kind == "goals" else ("persona",)

        def complete(item: Column) -> Column:
            return F.forall(F.array(*[J.has_key(item, k) for k in needed]), lambda has: has)

        good = F.exists(J.as_items(value), complete)
    return F.coalesce(good, F.lit(False))


def with_answer(requests: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """``requests`` with ``answer_id``, ``reply`` and ``n_attempts`` of their first good answer.

    Without a good one the first two are null; ``n_attempts`` counts all that are
    recorded, 0 if none. Requests need ``file_id`` and ``question_id``, for specs
    also ``goal_index``.
    """
    first = F.min(F.when(is_good(kind, F.col("reply")), F.struct("attempt", "answer_id", "reply")))
    found = answers.filter(F.col("kind") == kind).groupBy(*[F.col(k).alias(f"_{k}") for k in REQUEST])
    found = found.agg(first.alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = F.lit(True)
    for key in REQUEST if kind == "spec" else REQUEST[:2]:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return requests.join(found, same, "left").select(
        *requests.columns,
        F.col("_first.answer_id").alias("answer_id"),
        F.col("_first.reply").alias("reply"),
        F.coalesce("_n", F.lit(0)).alias("n_attempts"),
    )


def automatic_requests(files: DataFrame) -> DataFrame:
    """One request for each file, without an instruction."""
    return files.select("file_id", F.lit(None).cast("long").alias("question_id"))


def answered_goals(files: DataFrame, instructions: DataFrame, answers: DataFrame) -> DataFrame:
    """The goals of every file and of every instruction on one of them.

    ``files`` has ``file_id``; ``instructions`` has ``question_id, file_id, text``.
    Output: ``(file_id, question_id, position, goal_index, question, rationale,
    suggested_chart, source)``. Without a good answer an instruction's questions
    become goals of their own (source 'fallback'), and a file has one row with
    source 'error'.
    """
    asked = instructions.join(files.select("file_id"), "file_id", "left_semi").select(
        "file_id", "question_id", split_questions_array(F.col("text"), ",\n").alias("questions")
    )
    automatic = automatic_requests(files).withColumn("questions", F.lit(None).cast("array<string>"))
    requests = automatic.unionByName(asked.filter(F.size("questions") > 0))
    answered = with_answer(requests, answers, "goals").withColumn("request", F.struct("file_id", "question_id"))
    goals = normalize_goals(answered, "request", "reply", "questions")
    return goals.select("request.*", *[c for c in goals.columns if c != "request"])


def spec_requests(goals: DataFrame, answers: DataFrame) -> DataFrame:
    """Every goal with the model's chart spec for it and the row limit that its question names."""
    wanted = goals.filter(F.col("source") != "error").withColumn("asked_limit", extract_limit(F.col("question")))
    return with_answer(wanted, answers, "spec")


def reusable_specs(requests: DataFrame, headers: DataFrame, answers: DataFrame) -> DataFrame:
    """Spec requests with the same columns and question, and the answer that can serve them all.

    ``requests`` come from ``spec_requests``, ``headers`` has ``file_id, header``.
    Output: ``(column_names, question, n_requests, n_answered, answer_id, n_calls,
    reply)``. The answer is the earliest good one to any of the requests.
    """
    named = requests.filter(F.col("question") != "").join(
        headers.select("file_id", F.array_join("header", ", ").alias("column_names")), "file_id"
    )
    good = answers.filter((F.col("kind") == "spec") & is_good("spec", F.col("reply")))
    earliest = good.groupBy(*[F.col(k).alias(f"_{k}") for k in REQUEST]).agg(
        F.min(F.struct("created_at", "answer_id", "reply")).alias("_earliest")
    )
    same = F.lit(True)
    for key in REQUEST:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return (
        named.join(earliest, same, "left")
        .groupBy("column_names", "question")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count("answer_id").alias("n_answered"),
            F.min("_earliest").alias("_earliest"),
            F.sum("n_attempts").alias("n_calls"),
        )
        .select(
            "column_names", "question", "n_requests", "n_answered",
            F.col("_earliest.answer_id").alias("answer_id"), "n_calls", F.col("_earliest.reply").alias("reply"),
        )
    )
