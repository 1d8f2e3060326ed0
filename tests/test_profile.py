import datetime as dt
from decimal import Decimal

import pytest

from chartframe.plans import profile as R


def kinds_frame(spark):
    # Made-up rows for every kind rule; 'code' has a distinct ratio of exactly 0.5.
    rows = [
        (True, "2024-01-05", "2024", "A1", "x1", Decimal("1.50"), [1.0, float("nan")]),
        (False, "03/04/2021", "2024", "A1", "x2", Decimal("2.00"), [2.0]),
        (None, "4 Mar 2021", "2024", "B2", "x3", None, None),
        (True, "2021-12-31", "2024", "B2", "x4", Decimal("-1.00"), []),
    ]
    schema = "flag boolean, day string, year string, code string, note string, amount decimal(10,2), tags array<double>"
    return spark.createDataFrame(rows, schema)


def test_kinds(spark):
    kinds = {r.column_name: r.kind for r in R.infer_column_kinds(kinds_frame(spark)).collect()}
    assert kinds == {
        "flag": "boolean", "day": "date", "year": "category", "code": "string", "note": "string",
        "amount": "number", "tags": "other",
    }


def test_kinds_on_employee_table(employees):
    kinds = {r.column_name: r.kind for r in R.infer_column_kinds(employees).collect()}
    assert kinds["Department"] == "category" and kinds["Gender"] == "category"
    assert kinds["EmployeeID"] == kinds["ContestRating"] == kinds["TotalProblemsSolved"] == "number"


def test_cardinality_exact_and_approx(spark):
    df = kinds_frame(spark)
    exact = {r.column_name: r.num_unique_values for r in R.profile_cardinality(df).collect()}
    assert exact == {"flag": 2, "day": 4, "year": 1, "code": 2, "note": 4, "amount": 3, "tags": 3}
    approx = {r.column_name: r.num_unique_estimate for r in R.profile_cardinality(df, exact=False).collect()}
    assert approx == {k: float(v) for k, v in exact.items()}


def test_exact_cardinality_does_not_copy_rows_for_each_column(spark, capsys):
    R.profile_cardinality(spark.createDataFrame([(1, "a"), (2, "a")], "n int, t string")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Expand" not in plan


def test_cardinality_skips_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,)], "v double")
    assert R.profile_cardinality(df).collect()[0].num_unique_values == 1


def test_numeric_profile_skips_non_finite(spark):
    df = spark.createDataFrame([(1.0, 1), (float("inf"), 2), (float("nan"), None), (3.0, 4)], "v double, n long")
    p = {r.column_name: r for r in R.profile_numeric(df).collect()}
    assert (p["v"].min_value, p["v"].max_value) == (1.0, 3.0)
    assert p["v"].std == pytest.approx(2 ** 0.5)
    one = spark.createDataFrame([(1.0,)], "v double")
    assert R.profile_numeric(one).collect()[0].std is None


def test_temporal_profile(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), dt.date(2020, 5, 1)), (dt.datetime(2023, 1, 2), None)], "t timestamp_ntz, d date"
    )
    p = {r.column_name: r for r in R.profile_temporal(df).collect()}
    assert p["t"].earliest == dt.datetime(2023, 1, 2) and p["d"].latest == dt.datetime(2020, 5, 1)


def test_samples_distinct_repeatable(spark):
    df = spark.range(0, 500, 1, 4).selectExpr("id % 7 AS a", "CAST(id AS STRING) AS b", "CAST(NULL AS STRING) AS c")
    one = {r.column_name: r.samples for r in R.profile_samples(df, 3, 42).collect()}
    two = {r.column_name: r.samples for r in R.profile_samples(df.repartition(3), 3, 42).collect()}
    assert one == two
    assert len(set(one["a"])) == 3 and set(one["a"]) <= {str(i) for i in range(7)}
    assert one["c"] == []


def test_semantic_tags(spark):
    # Made-up contact rows for the tag rules.
    rows = [
        ("a@x.org", "https://e.org/1", "10.0.0.1", "02134", "Male", 40.1, -70.2, "12"),
        ("b@y.com", "http://e.org/2", "255.255.255.255", "02134-1234", "f", 41.0, 170.0, "3.5"),
        ("c@z.net", "https://e.org/3", "1.2.3.4", "99999", "Non-Binary", -89.0, -179.0, "7"),
    ]
    schema = "email string, url string, ip string, zip string, gender string, lat double, lng double, num string"
    tags = {r.column_name: r.tag for r in R.tag_semantic_types(spark.createDataFrame(rows, schema)).collect()}
    assert tags == {
        "email": "email", "url": "url", "ip": "ip address", "zip": "zip code", "gender": "gender",
        "lat": "latitude", "lng": "longitude", "num": "number",
    }
    bad_ip = spark.createDataFrame([("256.1.1.1",)], "ip string")
    assert R.tag_semantic_types(bad_ip).collect()[0].tag is None


def test_summary_columns(spark):
    out = R.profile_dataset(kinds_frame(spark)).collect()
    assert [r.column_name for r in sorted(out, key=lambda r: r.ordinal)] == kinds_frame(spark).columns
    amount = next(r for r in out if r.column_name == "amount")
    assert amount.kind == "number" and amount.min_value == "-1.00" and amount.max_value == "2.00"
    assert len(amount.samples) == 3
