import io
import zipfile

import pyarrow as pa
import pytest

from chartframe.sources import uploads as U
from chartframe.sources.upload_files import Unreadable, parse_delimited, parse_upload
from tests.helpers import by_key

# Made-up uploads: awkward headers, Latin-1 bytes, quoted commas and line breaks, doubled quotes,
# missing-value tokens, a short row, CRLF endings, bad bytes, JSON variants and one workbook.
AWKWARD_CSV = (
    'Unit Price ($),a.b,a b,Ann\xe9e,a_b\r\n'
    '1.5,"x, y","say ""hi""",Z\xfcrich,NA\r\n'
    '2,"two\nlines",,#N/A\r\n'
    '-3e2,plain,null,nan,<NA>\r\n'
).encode("latin-1")


def xlsx_bytes() -> bytes:
    buf = io.BytesIO()
    sheet = (
        '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>n/a</t></is></c><c r="B2"><v>1.50</v></c></row>'
        '<row r="4"><c r="B4"><v>7</v></c></row>'
        "</sheetData></worksheet>"
    )
    shared = (
        '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<si><t>value</t></si></sst>"
    )
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


FILES = [
    (1, "Awkward.CSV", "ISO-8859-1", AWKWARD_CSV),
    (2, "tabs.tsv", "UTF-8", b"a\tb\n1\t2\n3\n"),
    (3, "records.json", "UTF-8", b'[{"b": 1.50, "a": "x"}, {"a": null, "c": true}]'),
    (4, "lone.JSON", "UTF-8", b'{"k": "v"}'),
    (5, "truncated.json", "UTF-8", b'[{"a": 1'),
    (6, "empty.csv", "UTF-8", b""),
    (7, "notes.txt", "UTF-8", b"a,b\n1,2\n"),
    (8, "bad.csv", "UTF-8", b"a,b\n\xff\xfe,2\n"),
    (9, "control.csv", "UTF-8", b"a,b\n1\x01,2\n"),
    (10, "open.csv", "UTF-8", b'a,b\n"never closed,2\n'),
    (11, "book.xlsx", "UTF-8", xlsx_bytes()),
    (12, "broken.xlsx", "UTF-8", b"not a zip"),
    (13, "none.json", "UTF-8", b"[]"),
    (14, "mixed.json", "UTF-8", b'[{"a": 1}, 2]'),
    (15, "Awkward copy.csv", "ISO-8859-1", AWKWARD_CSV),
]


def files_frame(spark):
    import datetime as dt

    rows = [(i, n, e, dt.datetime(2024, 1, i), c) for i, n, e, c in FILES]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, encoding string, uploaded_at timestamp_ntz, content binary")


def test_parse_delimited_rules():
    assert parse_delimited('a,b\r\n"1,2","x""y"\r\n\r\n3,\n', ",") == [["a", "b"], ["1,2", 'x"y'], ["3", ""]]
    assert parse_delimited("a\n", ",") == [["a"]]
    assert parse_delimited('a,"b\r\nc"\n', ",") == [["a", "b\r\nc"]]
    assert parse_delimited('a\rb,"c"d\n"",', ",") == [["a\rb", "cd"], ["", ""]]
    for text in ('"a""', 'x,"', '"a\nb,c'):
        with pytest.raises(Unreadable):
            parse_delimited(text, ",")


def damaged_workbooks() -> list[bytes]:
    """Made-up damage: a compressed stream with changed bytes, and a reference to a missing shared string."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", "<worksheet>" + "<row/>" * 500 + "</worksheet>")
    stream = bytearray(buf.getvalue())
    stream[60:70] = b"\xff" * 10
    return [bytes(stream), xlsx_bytes().replace(b"<v>0</v>", b"<v>9</v>")]


def test_bad_and_empty_files_beside_good_ones(spark):
    files = [("a.csv", b"x,y\n"), ("b.csv", b"\n"), ("c.xlsx", xlsx_bytes())]
    files += [(f"{i}.xlsx", book) for i, book in enumerate(damaged_workbooks())]
    frame = spark.createDataFrame(
        [(i, name, "UTF-8", content) for i, (name, content) in enumerate(files)],
        "file_id bigint, file_name string, encoding string, content binary",
    )
    report = by_key(U.load_report(U.parse_uploads(frame)).collect(), "file_id")
    assert [report[i].status for i in range(5)] == ["loaded", "loaded", "loaded", "unreadable", "unreadable"]
    assert [(report[i].n_rows, report[i].n_columns) for i in range(2)] == [(0, 2), (0, 0)]
    cells = U.table_cells(U.parse_uploads(frame, ["csv"]), keep_empty=True)
    types = U.infer_cell_types(cells).orderBy("file_id", "ordinal").collect()
    assert [(r.file_id, r.column_name, r.inferred_type) for r in types] == [(0, "x", "double"), (0, "y", "double")]


def test_load_report(spark):
    report = by_key(U.load_report(U.parse_uploads(files_frame(spark))).collect(), "file_id")
    status = {k: r.status for k, r in report.items()}
    assert status == {
        1: "loaded", 2: "loaded", 3: "loaded", 4: "loaded", 5: "unreadable", 6: "empty", 7: "unsupported",
        8: "unreadable", 9: "unreadable", 10: "unreadable", 11: "loaded", 12: "unreadable", 13: "loaded",
        14: "unreadable", 15: "loaded",
    }
    assert (report[1].n_rows, report[1].n_columns, report[1].format) == (3, 5, "csv")
    assert (report[2].n_rows, report[2].n_columns) == (2, 2)
    assert (report[3].n_rows, report[3].n_columns) == (2, 2)
    assert (report[11].n_rows, report[11].n_columns) == (3, 2)
    assert report[6].n_rows is None and report[6].n_columns is None


def test_csv_cells(spark):
    cells = U.table_cells(U.parse_uploads(files_frame(spark)), ("csv",)).filter("file_id = 1").collect()
    got = {(r.row_no, r.column_name): r.value for r in cells}
    assert got[(1, "a.b")] == "x, y" and got[(1, "a b")] == 'say "hi"' and got[(1, "Année")] == "Zürich"
    assert got[(1, "a_b")] is None and got[(2, "a.b")] == "two\nlines" and got[(2, "a b")] is None
    assert got[(2, "a_b")] is None and got[(3, "Année")] is None and got[(3, "a b")] is None
    assert len(cells) == 15


def test_tsv_short_row(spark):
    cells = U.table_cells(U.parse_uploads(files_frame(spark)), ("tsv",)).collect()
    assert sorted((r.row_no, r.ordinal, r.value) for r in cells) == [(1, 1, "1"), (1, 2, "2"), (2, 1, "3"), (2, 2, None)]


def test_json_cells_and_census(spark):
    parsed = U.parse_uploads(files_frame(spark))
    cells = U.json_cells(parsed).collect()
    got = sorted((r.file_id, r.record_no, r.ordinal, r.key, r.value) for r in cells)
    assert got == [
        (3, 1, 1, "b", "1.50"), (3, 1, 2, "a", "x"), (3, 2, 1, "a", None), (3, 2, 2, "c", "true"),
        (4, 1, 1, "k", "v"), (14, 1, 1, "a", "1"),
    ]
    census = U.header_census(parsed).collect()
    errors = {r.file_id: r.error for r in census if r.error}
    assert errors == {2: "unsupported", 5: "unreadable", 6: "empty", 7: "unsupported", 8: "unreadable",
                      9: "unreadable", 10: "unreadable", 12: "unreadable", 13: "empty", 14: "unreadable"}
    names = sorted((r.file_id, r.ordinal, r.column_name) for r in census if not r.error and r.file_id in (3, 11))
    assert names == [(3, 1, "b"), (3, 2, "a"), (11, 1, "name"), (11, 2, "value")]


def test_xlsx_cells(spark):
    cells = U.table_cells(U.parse_uploads(files_frame(spark)), ("xlsx",)).collect()
    got = sorted((r.row_no, r.ordinal, r.value) for r in cells)
    assert got == [(1, 1, None), (1, 2, "1.50"), (2, 1, None), (2, 2, None), (3, 1, None), (3, 2, "7")]


def test_types_and_profiles(spark):
    parsed = U.parse_uploads(files_frame(spark))
    cells = U.table_cells(parsed, ("csv", "tsv"))
    types = {(r.file_id, r.column_name): r.inferred_type for r in U.infer_cell_types(cells).collect()}
    assert types[(1, "Unit Price ($)")] == "double" and types[(1, "a_b")] == "double"
    assert types[(1, "a.b")] == "string" and types[(2, "a")] == "long"
    prof = {(r.file_id, r.column_name): r for r in U.profile_cells(U.table_cells(parsed, ("csv",)), U.load_report(parsed)).collect()}
    p = prof[(1, "Unit Price ($)")]
    assert (p.n_rows, p.n_values, p.num_unique_values, p.min_value, p.max_value) == (3, 3, 3, -300.0, 2.0)


def test_clean_header_names(spark):
    census = U.header_census(U.parse_uploads(files_frame(spark)))
    names = sorted((r.ordinal, r.clean_name) for r in U.clean_header_names(census).filter("file_id = 1").collect())
    assert names == [(1, "Unit_Price____"), (2, "a_b"), (3, "a_b_2"), (4, "Ann_e"), (5, "a_b_3")]


def test_parse_upload_extension_case():
    assert parse_upload("X.CSV", "UTF-8", b"a\n1\n").status == "loaded"
    assert parse_upload("noext", "UTF-8", b"a").status == "unsupported"
    assert parse_upload("x.xls", "UTF-8", b"").status == "unsupported"


def test_few_files_are_decoded_at_once(monkeypatch):
    monkeypatch.setattr(U, "HELD_BYTES", 25)
    names, contents = [f"{i}.csv" for i in range(7)], [b"a,b\n1,2\n"] * 6 + [b"a\n" + b"1\n" * 50]
    files = {"file_id": range(7), "file_name": names, "encoding": ["UTF-8"] * 7, "content": contents}
    parts = list(U._parse_batches(iter([pa.RecordBatch.from_pydict({k: list(v) for k, v in files.items()})])))
    assert [p.column("file_id").to_pylist() for p in parts] == [[0, 1, 2], [3, 4, 5], [6]]
    assert parts[2].column("rows").to_pylist() == [[["1"]] * 50]
