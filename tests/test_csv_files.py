"""CSV files whose columns differ from the declared ones in order, number and content."""

import datetime as dt

import pytest

from tonality.plans.prepare import import_exports
from tonality.sources.csv_files import read_csv
from tonality.sources.workspace import new_folder

SCHEMA = "id bigint, text string, score double, at timestamp"


@pytest.fixture
def folder(tmp_path):
    def write(name, content):
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path)
    return write


def test_columns_are_taken_by_name(spark, folder):
    folder("a.csv", 'id,text,score,at\n1,"a,\n""b""",0.5,2026-01-02T03:04:05.000006Z\n')
    folder("b.csv", 'score,extra,text,id\n1.5,z,"",2\n,,,3\n')
    path = folder("c.csv", 'text,id\nx7,x7\n')
    rows = read_csv(spark, path, SCHEMA, bad_columns="bad", original="was").orderBy("text").collect()
    found = {(r.id, r.text, r.score, r.at, tuple(r.bad)) for r in rows}
    moment = dt.datetime(2026, 1, 2, 3, 4, 5, 6)
    assert found == {(1, 'a,\n"b"', 0.5, moment, ()), (2, "", 1.5, None, ()),
                     (3, None, None, None, ()), (None, "x7", None, None, ("id",))}
    assert [r.was.asDict() for r in rows if r.was] == [
        {"id": "x7", "text": "x7", "score": None, "at": None}]


def test_missing_columns_are_reported(spark, folder):
    path = folder("a.csv", "id,words\n1,a\n")
    with pytest.raises(Exception, match="lacks text; its columns are id, words"):
        read_csv(spark, path, SCHEMA, required=["text"]).collect()


def test_good_and_bad_rows_get_tables_of_their_own(spark, folder):
    schema = spark.createDataFrame([], "conversation string, customer_sentiment string, n int").schema
    path = folder("a.csv", "n,customer_sentiment,conversation\n1,neutral,hi\nmany,neutral,ho\n")
    out = new_folder(spark, "imported")
    assert import_exports(spark, path, schema, out).count() == 2
    assert [r.conversation for r in spark.read.parquet(f"{out}/usable=true").collect()] == ["hi"]
    bad = spark.read.parquet(f"{out}/usable=false").first()
    assert (bad.n, bad.bad_columns, bad.original.n) == (None, ["n"], "many")
