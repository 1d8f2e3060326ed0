"""Tables of logged questions, stored model replies and stored chart specs.

No model is called: these plans clean and check what a model already wrote.
All parsing uses built-in expressions (Spark's variant type for JSON), so each
is a narrow, per-row transformation that scales with the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.functions import json as J
from chartframe.functions.text import extract_limit, split_questions_array, strip_whitespace
from chartframe.operators.aggregate import AGGREGATIONS
from chartframe.plans.spec import CHART_TYPES

FALLBACK_RATIONALE = "Analysis based on user query: "
SORT_ORDERS = ("asc", "desc", "ascending", "descending")


# ---------------------------------------------------------------- questions


def split_questions(df: DataFrame, id_col: str, text_col: str, separators: str = ",\n") -> DataFrame:
    """``(id, position, question)``: one row per non-empty trimmed piece of each text."""
    pieces = split_questions_array(F.col(text_col), separators)
    return df.select(F.col(id_col), F.posexplode(pieces).alias("_pos", "question")).select(
        F.col(id_col), (F.col("_pos") + 1).cast("int").alias("position"), "question"
    )


def extract_limits(df: DataFrame, question_col: str = "question") -> DataFrame:
    """Adds ``limit``: the number after the first limit phrase of the question, or null."""
    return df.withColumn("limit", extract_limit(F.col(question_col)))


# ---------------------------------------------------------------- replies


def parsed_reply(text: Column) -> Column:
    """The cleaned reply as a variant, or null when it is not exactly one strict JSON value."""
    return J.parse_strict(J.clean_reply(text))


def parse_replies(df: DataFrame, id_col: str, text_col: str, fields: Sequence[str]) -> DataFrame:
    """``(id, position, <fields>..., valid)``: one row per item of a JSON list (or lone object).

    Items that are not objects, and missing or null keys, give null fields. A
    reply that does not parse, or is neither an object nor a list, gives one
    row with ``valid`` false. Each reply is parsed once; the later steps read
    the parsed column.
    """
    parsed = df.select(F.col(id_col), parsed_reply(F.col(text_col)).alias("_v"))
    listed = parsed.select(F.col(id_col), J.as_items(F.col("_v")).alias("_items"))
    entries = F.transform(
        F.col("_items"), lambda it: F.struct(*[J.as_text(J.field(it, k)).alias(k) for k in fields])
    )
    invalid = F.array(F.struct(*[F.lit(None).cast("string").alias(k) for k in fields]))
    rows = listed.select(
        F.col(id_col),
        F.col("_items").isNotNull().alias("valid"),
        F.coalesce(entries, invalid).alias("_rows"),
    )
    exploded = rows.select(F.col(id_col), "valid", F.posexplode("_rows").alias("_pos", "_it"))
    return exploded.select(
        F.col(id_col),
        F.when(F.col("valid"), (F.col("_pos") + 1).cast("int")).alias("position"),
        *[F.col("_it")[k].alias(k) for k in fields],
        "valid",
    )


def parse_summary_replies(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per field described in a stored dataset-summary reply.

    A summary reply is an object with ``name``, ``dataset_description`` and a
    ``fields`` list of ``{column, properties: {dtype, semantic_type,
    num_unique_values, ...}}``. Output: ``(id, position, name, column_name,
    dtype, semantic_type, num_unique_values, valid)``. A reply that does not
    parse, or is not an object, gives one row with ``valid`` false; a valid
    reply without fields gives one row with null field values.
    """
    parsed = df.select(F.col(id_col), parsed_reply(F.col(text_col)).alias("_v"))
    summary = parsed.select(
        F.col(id_col),
        (F.col("_v").isNotNull() & J.is_object(F.col("_v"))).alias("valid"),
        J.as_text(J.field(F.col("_v"), "name")).alias("name"),
        F.try_variant_get(F.col("_v"), "$.fields", "array<variant>").alias("_fields"),
    )
    entries = F.transform(
        F.col("_fields"),
        lambda f: F.struct(
            J.as_text(J.field(f, "column")).alias("column_name"),
            F.try_variant_get(f, "$.properties.dtype", "string").alias("dtype"),
            F.try_variant_get(f, "$.properties.semantic_type", "string").alias("semantic_type"),
            F.try_variant_get(f, "$.properties.num_unique_values", "bigint").alias("num_unique_values"),
        ),
    )
    empty = F.array(
        F.struct(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("dtype"),
            F.lit(None).cast("string").alias("semantic_type"),
            F.lit(None).cast("bigint").alias("num_unique_values"),
        )
    )
    rows = summary.select(
        F.col(id_col),
        "valid",
        F.when(F.col("valid"), F.col("name")).alias("name"),
        F.when(F.col("valid") & (F.size(entries) > 0), entries).otherwise(empty).alias("_rows"),
    )
    out = rows.select(F.col(id_col), "valid", "name", F.posexplode("_rows").alias("_pos", "_f"))
    return out.select(
        F.col(id_col),
        F.when(F.col("valid") & F.col("_f.column_name").isNotNull(), (F.col("_pos") + 1).cast("int")).alias("position"),
        "name",
        "_f.column_name",
        "_f.dtype",
        "_f.semantic_type",
        "_f.num_unique_values",
        "valid",
    )


def normalize_goals(df: DataFrame, id_col: str, reply_col: str, questions_col: str) -> DataFrame:
    """Goal rows from stored goal replies, with defaults and fallbacks.

    A goal is an object holding the keys index, question and rationale (a key
    holding null counts). With a question list: goals get their 0-based place
    in the reply as ``goal_index`` and a missing suggested_chart becomes 'bar';
    when nothing parses or no goal remains, every question becomes a fallback
    bar goal. Without a question list: goals keep their own index, and a reply
    with no goal gives a single row with source 'error'.
    Output: ``(id, position, goal_index, question, rationale, suggested_chart, source)``.
    """
    parsed = df.select(F.col(id_col), F.col(questions_col).alias("_q"), parsed_reply(F.col(reply_col)).alias("_v"))
    listed = parsed.select(F.col(id_col), "_q", J.as_items(F.col("_v")).alias("_items"))

    def is_goal(g: Column) -> Column:
        return J.has_key(g["item"], "index") & J.has_key(g["item"], "question") & J.has_key(g["item"], "rationale")

    placed = F.transform(F.col("_items"), lambda it, i: F.struct(i.alias("place"), it.alias("item")))
    goals_df = listed.select(F.col(id_col), "_q", F.filter(placed, is_goal).alias("_goals"))
    questions = F.col("_q")
    goals = F.col("_goals")

    def goal_row(g: Column, with_questions: bool) -> Column:
        item = g["item"]
        chart = J.as_text(J.field(item, "suggested_chart"))
        if with_questions:
            chart = F.when(J.has_key(item, "suggested_chart"), chart).otherwise(F.lit("bar"))
            index = g["place"]
        else:
            index = F.try_variant_get(item, "$.index", "int")
        return F.struct(
            index.cast("int").alias("goal_index"),
            J.as_text(J.field(item, "question")).alias("question"),
            J.as_text(J.field(item, "rationale")).alias("rationale"),
            chart.alias("suggested_chart"),
            F.lit("model").alias("source"),
        )

    fallback = F.transform(
        questions,
        lambda q, i: F.struct(
            i.cast("int").alias("goal_index"),
            q.alias("question"),
            F.concat(F.lit(FALLBACK_RATIONALE), q).alias("rationale"),
            F.lit("bar").alias("suggested_chart"),
            F.lit("fallback").alias("source"),
        ),
    )
    error = F.array(
        F.struct(
            F.lit(None).cast("int").alias("goal_index"),
            F.lit(None).cast("string").alias("question"),
            F.lit(None).cast("string").alias("rationale"),
            F.lit(None).cast("string").alias("suggested_chart"),
            F.lit("error").alias("source"),
        )
    )
    has_goals = F.coalesce(F.size(goals) > 0, F.lit(False))
    rows = (
        F.when(questions.isNotNull() & has_goals, F.transform(goals, lambda g: goal_row(g, True)))
        .when(questions.isNotNull(), fallback)
        .when(has_goals, F.transform(goals, lambda g: goal_row(g, False)))
        .otherwise(error)
    )
    out = goals_df.select(F.col(id_col), F.posexplode(rows).alias("_pos", "_g"))
    return out.select(F.col(id_col), (F.col("_pos") + 1).cast("int").alias("position"), "_g.*")


def reply_validity(
    df: DataFrame, kind_col: str = "kind", text_col: str = "reply", at_col: str = "created_at"
) -> DataFrame:
    """``(kind, day, n_replies, n_valid, valid_share)``: daily share of replies that parse as JSON."""
    valid = parsed_reply(F.col(text_col)).isNotNull()
    return (
        df.groupBy(F.col(kind_col).alias("kind"), F.to_date(F.col(at_col)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_replies"), F.count_if(valid).alias("n_valid"))
        .withColumn("valid_share", F.col("n_valid") / F.col("n_replies"))
    )


# ---------------------------------------------------------------- spec audit


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_type(v) == "STRING", F.lit(False))


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: null, '', 0, false, [] and {} are false."""
    t, txt = _type(v), J.as_text(v)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.coalesce(
        F.when(v.isNull(), F.lit(False))
        .when(t == "VOID", F.lit(False))
        .when(t == "STRING", txt != "")
        .when(numeric, F.try_variant_get(v, "$", "double") != 0)
        .when(t == "BOOLEAN", txt == "true")
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), txt != "{}")
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def _shown(v: Column) -> Column:
    """How Python prints a JSON value in a message: None for null, True/False for booleans."""
    t = _type(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit("None"))
        .when(t == "BOOLEAN", F.when(J.as_text(v) == "true", F.lit("True")).otherwise(F.lit("False")))
        .otherwise(J.as_text(v))
    )


def _repr(v: Column) -> Column:
    """Python's repr of a list element: quoted strings, bare numbers, None."""
    return F.when(_is_string(v), F.concat(F.lit("'"), J.as_text(v), F.lit("'"))).otherwise(_shown(v))


def _first_if_list(v: Column) -> Column:
    is_list = F.coalesce(_type(v).startswith("ARRAY"), F.lit(False))
    return F.when(is_list, F.try_variant_get(v, "$[0]", "variant")).otherwise(v)


def _in(v: Column, allowed: Column) -> Column:
    return _is_string(v) & F.coalesce(F.array_contains(allowed, J.as_text(v)), F.lit(False))


def _not_found(what: str, v: Column) -> Column:
    return F.concat(F.lit(f"{what} '"), _shown(v), F.lit("' not found in dataset"))


OUTPUT_FIELDS = ("chart", "x", "y", "agg", "sort_by", "sort_order", "columns_only", "limit")


def _limit(v: Column) -> Column:
    t = _type(v)
    txt = strip_whitespace(J.as_text(v))
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "bigint"))
        .when((t == "STRING") & txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("bigint"))
    )


def audit_specs(
    specs: DataFrame,
    dataset_columns: Mapping[str, Sequence[str]] | DataFrame,
    id_col: str = "spec_id",
    json_col: str = "spec_json",
    dataset_col: str = "dataset",
    with_kind: bool = False,
) -> DataFrame:
    """Check stored chart specs against their dataset's columns, in the validator's order.

    Returns the normalized fields and the first error of each spec:
    ``(id, chart, x, y, agg, sort_by, sort_order, columns_only, limit, error)``,
    with every field null when there is an error. ``with_kind`` adds
    ``error_kind``, a short name of the rule that failed ('ok' when none).
    ``dataset_columns`` maps each dataset to its column names: a literal map
    (from table schemas, of known size) or a DataFrame ``(<dataset_col>, columns)``
    joined on the dataset key, for per-file column lists.
    """
    keep = [F.col(id_col)] + ([F.col(dataset_col)] if with_kind else [])
    if isinstance(dataset_columns, DataFrame):
        # Per-row column lists (for example one per uploaded file), joined on the dataset key.
        with_cols = specs.join(dataset_columns.withColumnRenamed("columns", "_cols"), dataset_col, "left")
        columns_expr = F.col("_cols")
    else:
        cols_map = F.create_map(
            *[x for name, cols in dataset_columns.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
        ) if dataset_columns else F.create_map().cast("map<string,array<string>>")
        with_cols = specs
        columns_expr = cols_map[F.col(dataset_col)]
    # Stage 1: parse each spec once.
    parsed = with_cols.select(
        *keep,
        F.coalesce(columns_expr, F.array().cast("array<string>")).alias("_columns"),
        parsed_reply(F.col(json_col)).alias("_v"),
    )
    v = F.col("_v")
    # Stage 2: pull out the fields, lists reduced to their first item.
    names = ("chart", "x", "y", "agg", "sort_by", "sort_order")
    fields = parsed.select(
        *keep,
        "_columns",
        (v.isNotNull() & J.is_object(v)).alias("_obj"),
        J.has_key(v, "error").alias("_has_error"),
        J.as_text(J.field(v, "error")).alias("_error"),
        J.has_key(v, "chart").alias("_has_chart"),
        *[_first_if_list(J.field(v, k)).alias(k) for k in names],
        J.field(v, "columns_only").alias("_cols_only"),
        J.field(v, "limit").alias("_limit"),
    )
    columns = F.col("_columns")
    chart, x, y, agg, sort_by, sort_order = (F.col(k) for k in names)
    cols_only = F.col("_cols_only")
    cols_list = F.when(_is_string(cols_only), F.array(cols_only)).otherwise(
        F.try_variant_get(cols_only, "$", "array<variant>")
    )
    unknown_cols = F.filter(F.col("_cols_list"), lambda c: ~_in(c, columns))
    charts = F.array(*[F.lit(c) for c in CHART_TYPES])
    aggs = F.array(*[F.lit(a) for a in AGGREGATIONS])
    staged = fields.select("*", cols_list.alias("_cols_list"), _truthy(cols_only).alias("_cols_truthy"))

    checks = [
        (~F.col("_obj"), F.lit("Invalid JSON"), "invalid_json"),
        (F.col("_has_error"), F.col("_error"), "model_error"),
        (~F.col("_has_chart"), F.lit("Missing chart type in response"), "missing_chart"),
        (~_in(chart, charts), F.concat(F.lit("Invalid chart type: "), _shown(chart)), "invalid_chart"),
        (_truthy(x) & ~_in(x, columns), _not_found("Column", x), "unknown_x"),
        (_truthy(y) & ~_in(y, columns), _not_found("Column", y), "unknown_y"),
        (_truthy(agg) & ~_in(agg, aggs), F.concat(F.lit("Invalid aggregation method: "), _shown(agg)), "invalid_agg"),
        (
            _truthy(sort_by) & ~_in(sort_by, columns),
            F.concat(F.lit("Sort column '"), _shown(sort_by), F.lit("' not found in dataset")),
            "unknown_sort_by",
        ),
        (
            F.col("_cols_truthy") & F.col("_cols_list").isNull(),
            F.lit("columns_only must be a list"),
            "bad_columns_only",
        ),
        (
            F.col("_cols_truthy") & (F.size(unknown_cols) > 0),
            F.concat(F.lit("Columns not found: ["), F.array_join(F.transform(unknown_cols, _repr), ", "), F.lit("]")),
            "bad_columns_only",
        ),
    ]
    # Stage 3: the first failing rule, in order (1-based; 0 when every rule passes).
    fails = F.array(*[F.coalesce(cond, F.lit(False)) for cond, _, _ in checks])
    ruled = staged.select("*", F.array_position(fails, True).alias("_rule"))
    rule = F.col("_rule")
    # Stage 4: message and rule name, each a single lookup by rule number.
    error = F.when(rule > 0, F.element_at(F.array(*[message for _, message, _ in checks]), rule.cast("int")))
    kind = F.when(rule > 0, F.element_at(F.array(*[F.lit(name) for _, _, name in checks]), rule.cast("int"))).otherwise(
        F.lit("ok")
    )

    order_txt = J.as_text(sort_order)
    norm_order = F.when(
        _truthy(sort_order) & ~(_is_string(sort_order) & F.lower(order_txt).isin(*SORT_ORDERS)), F.lit("asc")
    ).otherwise(order_txt)
    ok = rule == 0
    out_fields = [
        J.as_text(chart).alias("chart"),
        J.as_text(x).alias("x"),
        J.as_text(y).alias("y"),
        J.as_text(agg).alias("agg"),
        J.as_text(sort_by).alias("sort_by"),
        norm_order.alias("sort_order"),
        F.transform(F.col("_cols_list"), J.as_text).alias("columns_only"),
        _limit(F.col("_limit")).alias("limit"),
    ]
    return ruled.select(
        F.col(id_col),
        *[F.when(ok, c).alias(n) for c, n in zip(out_fields, OUTPUT_FIELDS)],
        error.alias("error"),
        *([kind.alias("error_kind"), F.col(dataset_col)] if with_kind else []),
    )


def error_summary(audited: DataFrame, dataset_col: str = "dataset") -> DataFrame:
    """``(dataset, error_kind, n)``: audited specs counted by dataset and outcome."""
    return audited.groupBy(F.col(dataset_col), "error_kind").agg(F.count(F.lit(1)).alias("n"))
