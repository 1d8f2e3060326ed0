import os
from chartframe.plans.profile import profile_dataset
from chartframe.sources.files import extract_columns, scan_xlsx
from chartframe.sources.tables import read_table
from tests.test_uploads import xlsx_bytes


def test_files_on_storage(spark, scratch):
    with open(os.path.join(scratch, "book.xlsx"), "wb") as f:
        f.write(xlsx_bytes())
    with open(os.path.join(scratch, "a.csv"), "wb") as f:
        f.write('x,"y, z"\n1,2\n'.encode())
    census = sorted((os.path.basename(r.path), r.ordinal, r.column_name) for r in extract_columns(spark, scratch).collect())
    assert census == [("a.csv", 1, "x"), ("a.csv", 2, "y, z"), ("book.xlsx", 1, "name"), ("book.xlsx", 2, "value")]
    rows = scan_xlsx(spark, scratch, "name string, value double").collect()
    assert sorted(((r.name, r.value) for r in rows), key=lambda t: (t[1] is None, t[1] or 0)) == [
        (None, 1.5), (None, 7.0), (None, None)
    ]
    df = read_table(spark, os.path.join(scratch, "a.csv"))
    assert df.columns == ["x", "y, z"] and df.collect()[0]["y, z"] == 2


def test_types_come_from_the_values(spark, scratch):
    text = "n,d,b,s,none\n1,1.5,true,Z\xfcrich,NA\nNA,2,FALSE,7,\n"
    for name, sep in (("t.csv", ","), ("t.tsv", "\t")):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(text.replace(",", sep).encode("latin-1"))
        df = read_table(spark, os.path.join(scratch, name), "ISO-8859-1")
        assert [t for _, t in df.dtypes] == ["bigint", "double", "boolean", "string", "double"]
        assert sorted(map(tuple, df.collect()), key=str) == [(1, 1.5, True, "Z\xfcrich", None), (None, 2.0, False, "7", None)]
    with open(os.path.join(scratch, "t.json"), "w") as f:
        f.write('[{"a": 1, "b": "x"}, {"a": null}]')
    assert sorted(map(tuple, read_table(spark, os.path.join(scratch, "t.json")).collect()), key=str) == [(1, "x"), (None, None)]
    with open(os.path.join(scratch, "t.xlsx"), "wb") as f:
        f.write(xlsx_bytes())
    book = read_table(spark, os.path.join(scratch, "t.xlsx"))
    assert book.dtypes == [("name", "double"), ("value", "double")]
    assert [r.value for r in book.collect()] == [1.5, None, 7.0]
