"""Approximate profiles against exact values computed by brute force at sf0.01."""

import bisect

import duckdb
import pytest

from tonality.plans import corpus as corpus_jobs


@pytest.fixture(scope="module")
def con(sf01):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{sf01}/support_conversations.parquet')")
    return c


def test_length_quantiles_within_rank_error(spark, sf01, con):
    exact = {}
    for label, x in con.execute("""
            SELECT customer_sentiment, length(conversation) FROM
              (SELECT DISTINCT ON (conv_key) * FROM t)
            WHERE customer_sentiment IN ('positive', 'neutral', 'negative')
              AND conversation IS NOT NULL""").fetchall():
        exact.setdefault(label, []).append(x)
    out = corpus_jobs.length_quantiles_job(spark, sf01).collect()
    assert sorted(r.customer_sentiment for r in out) == sorted(exact)
    for r in out:
        xs = sorted(exact[r.customer_sentiment])
        n = len(xs)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert lo < hi, "a returned quantile must be an actual length"
            target = q * n
            # Some rank held by the value lies within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_texts_close_to_exact(spark, sf01, con):
    from tonality.functions.text import normalize_text
    df = spark.read.parquet(f"{sf01}/support_conversations.parquet")
    exact = {r[0]: r[1] for r in df.groupBy("issue_area").count().collect()}
    distinct = {r[0]: r[1] for r in df.where("conversation IS NOT NULL")
                .select("issue_area", normalize_text("conversation").alias("t"))
                .distinct().groupBy("issue_area").count().collect()}
    out = corpus_jobs.approx_distinct_texts_job(spark, sf01).collect()
    for r in out:
        assert r.n_rows == exact[r.issue_area]
        d = distinct[r.issue_area]
        assert abs(r.distinct_texts - d) <= max(2, 0.05 * d)
