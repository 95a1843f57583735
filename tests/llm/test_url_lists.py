from datetime import datetime

from pyspark.sql import functions as F

from tonality.llm.url_lists import judge_captures, url_patterns


def day(n):
    return datetime(2026, 1, n)


def test_entries_count_while_they_are_active(spark):
    entries = spark.createDataFrame([
        ("bad.org", "block", "add", day(5)), ("bad.org", "block", "remove", day(10)),
        ("bad.org", "block", "add", day(20)), ("bad.org", "block", "add", day(22)),
        ("good.bad.org", "allow", "add", day(6)), ("site.net/ads", "block", "add", day(1)),
        ("once.com", "block", "add", day(3)), ("once.com", "block", "remove", day(3)),
        (None, "block", "add", day(1)), ("x.com", "block", "add", None)],
        "pattern string, kind string, action string, dated timestamp")
    captures = [
        (1, "http://www.BAD.org/x?y=1", day(4)), (2, "http://www.BAD.org/x?y=1", day(5)),
        (3, "https://a.bad.org:80", day(9)), (4, "https://a.bad.org", day(10)),
        (5, "https://a.bad.org", day(21)), (6, "https://u@good.bad.org/z", day(23)),
        (7, "http://site.net/ads/1.html", day(2)), (8, "http://site.net/adsense", day(2)),
        (9, "http://once.com", day(4)), (10, None, day(4)), (11, "no url", day(4)),
        (12, "http://bad.org", None), (None, "http://bad.org", day(6)), (2, "http://www.BAD.org/x?y=1",
                                                                         day(5))]
    frame = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp")
    rows = judge_captures(frame, entries).collect()
    assert sorted(r.capture_id or -1 for r in rows if r.blocked) == [-1, 2, 2, 3, 5, 7]
    assert {r.capture_id: r.listed_since for r in rows if r.blocked}[5] == day(20)
    assert len(rows) == len(captures)
    assert judge_captures(frame, entries.where("false")).where("blocked").count() == 0
    assert judge_captures(frame.where("false"), entries).count() == 0


def test_entries_are_written_like_captures(spark):
    entries = spark.createDataFrame([
        ("a.org/Private", "block", "add", day(1)), ("WWW.B.org", "block", "add", day(1)),
        ("www.c.org", "block", "add", day(1)), ("c.org", "block", "remove", day(2)),
        ("www.net", "block", "add", day(1)), ("D.org/x/", "block", "add", day(1))],
        "pattern string, kind string, action string, dated timestamp")
    urls = ["http://a.org/Private/1", "http://a.org/private/1", "http://www.b.org/", "http://b.org",
            "http://c.org", "http://www.net/1", "http://e.net", "http://d.org/x/y"]
    captures = spark.createDataFrame([(i, url, day(3)) for i, url in enumerate(urls)],
                                     "capture_id long, url string, fetched_at timestamp")
    rows = judge_captures(captures, entries).where("blocked").collect()
    assert sorted(r.capture_id for r in rows) == [0, 2, 3, 5, 7]


def test_patterns(spark):
    row = spark.range(1).select(url_patterns(F.lit("https://www.a.b.org/en/news/?q")).alias("p"))
    assert row.first().p == ["a.b.org", "b.org", "org", "a.b.org/en", "a.b.org/en/news"]
