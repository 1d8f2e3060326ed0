from chartframe.plans import replies as T
from tests.helpers import by_key


def test_split_questions(spark):
    # Made-up instructions.
    rows = [(1, " top 5 brands , price vs size\r\nlaptop 15,, "), (2, None), (3, ""), (4, " ,\n, ")]
    df = spark.createDataFrame(rows, "id long, text string")
    out = [tuple(r) for r in T.split_questions(df, "id", "text").collect()]
    assert out == [(1, 1, "top 5 brands"), (1, 2, "price vs size"), (1, 3, "laptop 15")]


def test_extract_limits(spark):
    texts = ["Top10", "first 3 rows", "LIMIT 20 rows", "top 0", "top -2", "laptop 15", "no number", "xtop 4 top 6", "Ärger top\t7"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, question string")
    got = [r.limit for r in T.extract_limits(df).orderBy("id").collect()]
    assert got == [10, 3, 20, 0, None, None, None, 6, 7]


def replies(spark):
    # Made-up model replies: fenced, unfenced, lone object, invalid, missing or null keys, empty list.
    rows = [
        (1, '```json\n[{"persona": "Analyst", "rationale": "r1"}, {"persona": null}]\n```', None),
        (2, '{"persona": "Lead", "rationale": "r2"}', None),
        (3, "{'persona': 'single quotes'}", None),
        (4, "[]", None),
        (5, 'Here you go: [{"persona": "x"}]', None),
        (6, '[{"persona": "x"}] trailing', None),
        (7, "12", None),
        (8, '["text", {"persona": "P", "rationale": 3}]', None),
    ]
    return spark.createDataFrame(rows, "id long, reply string, questions array<string>")


def test_parse_replies(spark):
    out = [tuple(r) for r in T.parse_replies(replies(spark), "id", "reply", ["persona", "rationale"]).collect()]
    assert sorted(out, key=lambda r: (r[0], r[1] or 0)) == [
        (1, 1, "Analyst", "r1", True), (1, 2, None, None, True),
        (2, 1, "Lead", "r2", True),
        (3, None, None, None, False),
        (5, None, None, None, False),
        (6, None, None, None, False),
        (7, None, None, None, False),
        (8, 1, None, None, True), (8, 2, "P", "3", True),
    ]


def goal_replies(spark):
    # Made-up goal replies.
    good = '[{"index": 5, "question": "q1", "rationale": "r"}, {"index": 6, "question": "q2"}, {"index": 7, "question": "q3", "rationale": null, "suggested_chart": null}]'
    rows = [
        (1, good, ["u1", "u2"]),
        (2, good, None),
        (3, "not json", ["u1", "u2"]),
        (4, "not json", None),
        (5, '[{"question": "q"}]', ["only"]),
        (6, "[]", []),
    ]
    return spark.createDataFrame(rows, "id long, reply string, questions array<string>")


def test_normalize_goals(spark):
    out = [tuple(r) for r in T.normalize_goals(goal_replies(spark), "id", "reply", "questions").collect()]
    got = sorted(out, key=lambda r: (r[0], r[1]))
    assert got == [
        (1, 1, 0, "q1", "r", "bar", "model"),
        (1, 2, 2, "q3", None, None, "model"),
        (2, 1, 5, "q1", "r", None, "model"),
        (2, 2, 7, "q3", None, None, "model"),
        (3, 1, 0, "u1", "Analysis based on user query: u1", "bar", "fallback"),
        (3, 2, 1, "u2", "Analysis based on user query: u2", "bar", "fallback"),
        (4, 1, None, None, None, None, "error"),
        (5, 1, 0, "only", "Analysis based on user query: only", "bar", "fallback"),
    ]


def specs(spark):
    # Made-up stored specs, one per audit rule.
    rows = [
        (1, '{"chart": "bar", "x": "a", "y": "b", "agg": "mean", "sort_by": "b", "sort_order": "DESC", "limit": "3"}'),
        (2, '{"error": "cannot map"}'),
        (3, '{"x": "a"}'),
        (4, '{"chart": "Bar"}'),
        (5, '{"chart": ["pie", "bar"], "x": ["zz"]}'),
        (6, '{"chart": "bar", "x": "a", "y": "nope"}'),
        (7, '{"chart": "bar", "agg": "avg"}'),
        (8, '{"chart": "bar", "sort_by": "q"}'),
        (9, '{"chart": "bar", "sort_order": "ascending", "columns_only": "a", "limit": 1.5}'),
        (10, '{"chart": "bar", "sort_order": "sideways", "columns_only": ["a", "q", "r"]}'),
        (11, "```json\n{\"chart\": \"boxplot\", \"y\": [], \"limit\": \"x\"}\n```"),
        (12, '{"chart": null}'),
        (13, "[1, 2]"),
        (14, None),
        (15, '{"chart": "bar", "sort_order": "sideways", "columns_only": ["a"], "limit": -2}'),
    ]
    return spark.createDataFrame(rows, "spec_id long, spec_json string").selectExpr("*", "'t' AS dataset")


def test_audit_specs(spark):
    out = by_key(T.audit_specs(specs(spark), {"t": ["a", "b"]}).collect(), "spec_id")
    assert tuple(out[1])[1:] == ("bar", "a", "b", "mean", "b", "DESC", None, 3, None)
    assert out[2].error == "cannot map" and out[2].chart is None
    assert out[3].error == "Missing chart type in response"
    assert out[4].error == "Invalid chart type: Bar"
    assert out[5].error == "Invalid chart type: pie" or out[5].error == "Column 'zz' not found in dataset"
    assert out[6].error == "Column 'nope' not found in dataset"
    assert out[7].error == "Invalid aggregation method: avg"
    assert out[8].error == "Sort column 'q' not found in dataset"
    assert (out[9].sort_order, out[9].columns_only, out[9].limit, out[9].error) == ("ascending", ["a"], 1, None)
    assert out[10].error == "Columns not found: ['q', 'r']"
    assert (out[11].chart, out[11].y, out[11].limit, out[11].error) == ("boxplot", None, None, None)
    assert out[12].error == "Invalid chart type: None"
    assert out[13].error == "Invalid JSON" and out[14].error == "Invalid JSON"
    assert (out[15].sort_order, out[15].limit) == ("asc", -2)


def test_spec_error_summary(spark):
    audited = T.audit_specs(specs(spark), {"t": ["a", "b"]}, with_kind=True)
    counts = {r.error_kind: r.n for r in T.error_summary(audited).collect()}
    assert counts["ok"] == 4 and counts["invalid_json"] == 2 and counts["bad_columns_only"] == 1


def test_reply_validity(spark):
    import datetime as dt

    df = replies(spark).selectExpr("'persona' AS kind", "reply", "TIMESTAMP_NTZ'2024-01-01 10:00:00' AS created_at")
    r = T.reply_validity(df).collect()[0]
    assert (r.day, r.n_replies, r.n_valid) == (dt.date(2024, 1, 1), 8, 5)


def test_parse_summary_replies(spark):
    # Made-up summary replies: fenced valid, no fields, invalid.
    rows = [
        (1, '```json\n{"name": "d", "fields": [{"column": "a", "properties": {"dtype": "number", "semantic_type": "", '
            '"num_unique_values": 4}}, {"column": "b", "properties": {}}]}\n```'),
        (2, '{"name": "e", "fields": []}'),
        (3, '{"name": "broken"'),
    ]
    df = spark.createDataFrame(rows, "id long, reply string")
    out = sorted((tuple(r) for r in T.parse_summary_replies(df, "id", "reply").collect()), key=lambda r: (r[0], r[1] or 0))
    assert out == [
        (1, 1, "d", "a", "number", "", 4, True),
        (1, 2, "d", "b", None, None, None, True),
        (2, None, "e", None, None, None, None, True),
        (3, None, None, None, None, None, None, False),
    ]
