"""Requests answered from recorded replies: retries, missing answers, and answers that can be used again."""

import json

import pytest
from pyspark.sql import functions as F

from chartframe.jobs.analysis_jobs import chart_goals
from chartframe.plans import answers as A
from chartframe.sources import uploads as U

# Everything below is made up for the test: uploads, instructions and what the model said.
FILES = [(1, "a.csv", b"k,v\np,1\nq,2\nq,5\n"), (2, "b.csv", b"k,v\nz,9\n"), (3, "c.csv", b"other\n1\n")]
INSTRUCTIONS = [(10, 1, "top 1 k, sum of v"), (11, 2, "sum of v"), (12, 1, " , "), (13, 99, "no such file"), (14, None, "x")]


def goal(i, question):
    return {"index": i, "question": question, "rationale": "r"}


SPEC = '{"chart": "bar", "x": "k", "y": "v", "agg": "sum", "sort_by": "v", "sort_order": "desc"}'
ANSWERS = [  # answer, file, kind, instruction, goal, attempt, reply; created in this order
    (1, 1, "goals", None, None, 1, None),
    (2, 1, "goals", None, None, 2, "[]"),
    (3, 1, "goals", None, None, 3, "```json\n" + json.dumps([goal(0, "sum of v"), goal(1, "odd")]) + "\n```"),
    (4, 2, "goals", None, None, 1, "[{'index': 0"),
    (5, 1, "spec", None, 0, 2, SPEC),
    (6, 1, "spec", None, 0, 1, SPEC[:20]),
    (7, 1, "spec", None, 0, 3, '{"error": "too late"}'),
    (8, 1, "spec", None, 1, 1, ""),
    (9, 1, "goals", 10, None, 1, json.dumps([goal(0, "top 1 k"), goal(1, "sum of v")])),
    (10, 1, "spec", 10, 0, 1, SPEC),
    (11, 2, "spec", 11, 0, 1, '{"error": "cannot"}'),
]


@pytest.fixture(scope="module")
def tables(spark):
    files = spark.createDataFrame(
        [(i, n, "UTF-8", c) for i, n, c in FILES], "file_id long, file_name string, encoding string, content binary"
    )
    asked = spark.createDataFrame(INSTRUCTIONS, "question_id long, file_id long, text string")
    answers = spark.createDataFrame(
        ANSWERS, "answer_id long, file_id long, kind string, question_id long, goal_index int, attempt int, reply string"
    )
    answers = answers.withColumn("created_at", F.timestamp_seconds("answer_id"))
    parsed = U.parse_uploads(files)
    return parsed, answers, A.answered_goals(parsed, asked, answers)


def test_first_good_attempt_and_requests_without_one(tables):
    goals = sorted(((r.file_id, r.question_id, r.goal_index, r.question, r.source) for r in tables[2].collect()), key=str)
    assert goals == sorted(
        [
            (1, None, 0, "sum of v", "model"),
            (1, None, 1, "odd", "model"),
            (2, None, None, None, "error"),
            (3, None, None, None, "error"),
            (1, 10, 0, "top 1 k", "model"),
            (1, 10, 1, "sum of v", "model"),
            (2, 11, 0, "sum of v", "fallback"),
        ],
        key=str,
    )


def test_every_goal_has_its_chart_or_a_reason(tables):
    parsed, answers, goals = tables
    found = {}
    for r in chart_goals(goals, answers, parsed).orderBy("position").collect():
        found.setdefault((r.file_id, r.question_id, r.goal_index), []).append(r.error or (r.x, r.value))
    lost = ["no usable chart spec from the model"]
    assert found == {
        (1, None, 0): [("q", 7.0), ("p", 1.0)],
        (1, None, 1): lost,
        (1, 10, 0): [("q", 7.0)],  # its question asks for one
        (1, 10, 1): lost,
        (2, 11, 0): ["cannot"],
        (2, None, None): ["no usable goals from the model"],
        (3, None, None): ["no usable goals from the model"],
    }


def test_answers_serve_equal_requests(tables):
    parsed, answers, goals = tables
    made = A.reusable_specs(A.spec_requests(goals, answers), parsed, answers)
    assert {tuple(r)[:-1] for r in made.collect()} == {
        ("k, v", "sum of v", 3, 2, 5, 4),
        ("k, v", "odd", 1, 0, None, 1),
        ("k, v", "top 1 k", 1, 1, 10, 1),
    }


def test_no_answers_at_all(tables):
    parsed, answers, _ = tables
    asked = parsed.select(F.col("file_id").alias("question_id"), "file_id", F.lit("a").alias("text")).limit(0)
    goals = A.answered_goals(parsed, asked, answers.limit(0))
    assert [r.source for r in goals.collect()] == ["error"] * 3
