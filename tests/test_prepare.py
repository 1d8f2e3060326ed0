import math

import pytest
from pyspark.sql import Row

from chartframe.operators.prepare import (
    clean_column_names,
    project_columns,
    sample_rows,
    sanitize_non_finite,
    select_numeric,
    unique_clean_names,
)


def test_project_columns_order_sort_key_and_unknown(employees):
    out = project_columns(employees, ["Gender", "nope", "Department"], "ContestRating")
    assert out.columns == ["Gender", "Department", "ContestRating"]
    assert project_columns(employees, ["Gender"], "Gender").columns == ["Gender"]
    with pytest.raises(ValueError):
        project_columns(employees, ["nope"])


def test_sanitize_non_finite_nested(spark):
    inf = float("inf")
    df = spark.createDataFrame(
        [(1, float("nan"), [1.0, inf, float("nan")], {"a": -inf}, Row(x=inf, y="NaN"), "inf")],
        "id long, v double, arr array<double>, m map<string,double>, s struct<x:double,y:string>, t string",
    )
    r = sanitize_non_finite(df).collect()[0]
    assert r.v is None and r.arr == [1.0, None, None] and r.m == {"a": None}
    assert r.s.x is None and r.s.y == "NaN" and r.t == "inf"
    assert sanitize_non_finite(df).schema == df.schema


def test_select_numeric_drops_booleans(spark):
    df = spark.createDataFrame([(1, True, 1.5, "x")], "a long, b boolean, c double, d string")
    assert select_numeric(df).columns == ["a", "c"]


def test_sample_rows_exact_size_repeatable_and_sub_multiset(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("id % 300 AS k", "id")
    a = sample_rows(df, 100, 42).collect()
    b = sample_rows(df.repartition(3), 100, 42).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    assert sample_rows(df, 5000, 42).count() == 1000
    assert sample_rows(df, 0, 42).count() == 0


def test_clean_names_collisions():
    names = ["Unit Price ($)", "a.b", "a b", "Année", "a_b", "A_B", "a_b_2"]
    assert unique_clean_names(names) == ["Unit_Price____", "a_b", "a_b_2", "Ann_e", "a_b_3", "A_B_4", "a_b_2_2"]


def test_clean_column_names_frame(spark):
    df = spark.createDataFrame([(1, 2)], "`x y` long, `x.y` long")
    assert clean_column_names(df).columns == ["x_y", "x_y_2"]


def test_fixture_std_not_truncated(employees):
    from chartframe.plans.profile import profile_numeric

    std = {r.column_name: r.std for r in profile_numeric(employees).collect()}
    assert math.isclose(std["EmployeeID"], 2.449490, rel_tol=1e-6)
    assert math.isclose(std["ContestRating"], 0.358319, rel_tol=1e-5)
    assert math.isclose(std["TotalProblemsSolved"], 40.421882, rel_tol=1e-6)
