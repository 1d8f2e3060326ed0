import os

from chartframe.jobs.analysis_jobs import _upload_tables
from chartframe.plans.upload_analysis import run_specs_on_cells
from chartframe.sources import uploads as U
from tests.test_uploads import files_frame


def test_specs_run_on_upload_cells(spark):
    parsed = U.parse_uploads(files_frame(spark))
    cells = U.table_cells(parsed)
    types = U.infer_cell_types(cells).select("file_id", "column_name", "inferred_type")
    # Made-up specs over the made-up files: a count, a sum by text key, a mean of a text column, a raw series.
    specs = spark.createDataFrame(
        [
            (11, 1, "a.b", None, "count", None, None, None),
            (11, 2, "a.b", "Unit Price ($)", "sum", "Unit Price ($)", "desc", 1),
            (11, 3, "a.b", "a b", "mean", None, None, None),
            (2, 4, "a", "b", None, "b", "desc", None),
            (1, 5, None, "a b", "count", None, None, None),
            (1, 6, "a.b", None, None, None, None, None),
            (1, 7, "a.b", "a.b", None, "Unit Price ($)", "desc", 2),
        ],
        "file_id bigint, spec_key bigint, x string, y string, agg string, sort_by string, sort_order string, limit bigint",
    ).selectExpr("CASE WHEN spec_key = 4 THEN 2 ELSE 1 END AS file_id", "spec_key", "x", "y", "agg", "sort_by", "sort_order", "limit")
    out = {}
    for r in run_specs_on_cells(cells, specs, types).collect():
        out.setdefault(r.spec_key, []).append(r)
    assert sorted((r.x, r.value) for r in out[1]) == [("plain", 1.0), ("two\nlines", 1.0), ("x, y", 1.0)]
    assert [(r.position, r.x, r.value) for r in out[2]] == [(1, "two\nlines", 2.0)]
    assert out[3][0].error == "aggregation mean needs a numeric measure"
    assert [(r.position, r.x, r.value) for r in out[4]] == [(1, "1", 2.0)]
    assert (out[5][0].error, out[6][0].error) == ("no key column to chart", "no measure to chart")
    assert [r.x for r in sorted(out[7], key=lambda r: r.position)] == ["two\nlines", "x, y"]


def test_json_keys_are_columns_wherever_they_stand(spark, scratch):
    # Made-up files: keys in another order, a missing and a repeated key, headers without rows, no records.
    files = spark.createDataFrame(
        [
            (1, "a.json", "UTF-8", b'[{"k":"p","v":1},{"v":5,"k":"q"},{"v":7},{"k":"q","v":2,"v":3,"w":"late"}]'),
            (2, "head.csv", "UTF-8", b"a,b\n"),
            (3, "none.json", "UTF-8", b"[]"),
        ],
        "file_id bigint, file_name string, encoding string, content binary",
    )
    parsed = U.parse_uploads(files)
    cells, columns, types = _upload_tables(parsed)
    assert {r.file_id: r.columns for r in columns.collect()} == {1: ["k", "v", "w"], 2: ["a", "b"], 3: []}
    specs = spark.createDataFrame(
        [(1, 1, "k", "v", "sum", None, None, None)],
        "file_id bigint, spec_key bigint, x string, y string, agg string, sort_by string, sort_order string, limit bigint",
    )
    assert {r.x: r.value for r in run_specs_on_cells(cells, specs, types).collect()} == {"p": 1.0, "q": 8.0}
    U.write_tables(parsed, path := os.path.join(scratch, "tables"))
    written = [tuple(r) for r in spark.read.parquet(path).where("file_id > 1").select("file_id", "row_no", "column_name").collect()]
    assert sorted(written, key=str) == [(2, None, "a"), (2, None, "b"), (3, None, None)]


def test_equal_keys_stay_in_the_order_of_the_file(spark):
    rows = "".join(f"k,{n * 37 % 101}\n" for n in range(100))  # made-up values in no order
    files = spark.createDataFrame([(1, "a.csv", "UTF-8", f"k,v\n{rows}".encode())], "file_id long, file_name string, encoding string, content binary")
    cells, _, types = _upload_tables(U.parse_uploads(files))
    specs = spark.createDataFrame(
        [(1, 1, "k", "v", None, None, None, None)],
        "file_id bigint, spec_key bigint, x string, y string, agg string, sort_by string, sort_order string, limit bigint",
    )
    drawn = run_specs_on_cells(cells.repartition(7, "value"), specs, types).orderBy("position").collect()
    assert [r.value for r in drawn] == [n * 37 % 101 for n in range(100)]
