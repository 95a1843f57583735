"""Streaming jobs over small made-up arrivals: resuming from a checkpoint with new and
repeated files gives the batch result."""

import datetime as dt

from tonality.operators import history
from tonality.sources.workspace import new_folder
from tonality.streaming import corpus_stream
from tonality.streaming.corpus_stream import (daily_sentiment_stream, prepare_stream,
                                              read_daily_sentiment, read_prepared)
from tonality.streaming.sinks import compact, read_latest, write_batch

HIST = "run_id bigint, epoch int, step int, metric string, value double, logged_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def _history_rows():
    loss = [1.0, 0.8, 0.9, 0.8, 0.9, 0.9, 0.9, 0.9, 0.1]
    f1 = [0.3, 0.4, 0.5, 0.5, 0.4, 0.4, 0.4, 0.4, 0.9]
    rows = []
    for e in range(9):
        ts = T0 + dt.timedelta(hours=e)
        rows += [(1, e, None, "val_loss", loss[e], ts), (1, e, None, "val_f1_macro", f1[e], ts),
                 (1, e, 0, "batch_loss", 0.5, ts), (2, e, None, "val_loss", 1.0 - e / 10, ts)]
    return rows


CORPUS = ("conv_key bigint, customer_sentiment string, conversation string, "
          "created_at timestamp, ingested_at timestamp")


def test_prepare_and_daily_counts_stream(spark):
    folder = new_folder(spark, "test-prepare")
    day = dt.timedelta(days=1)
    rows = [(1, "neutral", "Hi THERE!", T0, T0), (2, "NEUTRAL", "x", T0, T0),
            (3, "negative", None, T0 - 30 * day, T0 + day), (4, None, "y", T0, T0 + day),
            (5, "positive", "Great, thanks", T0 + day, T0 + 2 * day)]
    src = f"{folder}/in"
    spark.createDataFrame(rows[:3], CORPUS).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[2:] + rows[:1], CORPUS).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(CORPUS).option("maxFilesPerTrigger", 1).parquet(src)
    prepare_stream(stream, f"{folder}/corpus", f"{folder}/quarantine",
                   f"{folder}/ck").awaitTermination()
    got = {r.conv_key: r for r in read_prepared(spark, f"{folder}/corpus").collect()}
    assert sorted(got) == [1, 3, 5]
    assert got[1].processed_text == "hi there" and got[3].text_length is None
    bad = spark.read.parquet(f"{folder}/quarantine").select("conv_key", "reason").distinct()
    assert sorted((r.conv_key, r.reason) for r in bad.collect()) == [
        (2, "unknown_label"), (4, "null_label")]
    stream = spark.readStream.schema(CORPUS).option("maxFilesPerTrigger", 1).parquet(src)
    daily_sentiment_stream(stream, f"{folder}/daily", f"{folder}/ck2").awaitTermination()
    counts = {(str(r.day), r.customer_sentiment): r.n
              for r in read_daily_sentiment(spark, f"{folder}/daily").collect()}
    assert counts == {("2026-03-01", "neutral"): 1, ("2026-01-30", "negative"): 1,
                      ("2026-03-02", "positive"): 1}


def test_daily_counts_take_rows_of_any_age(spark):
    """Each file is one micro-batch; the third arrives with a row of five days before the first."""
    folder = new_folder(spark, "test-late")
    day = dt.timedelta(days=1)
    rows = [(1, "neutral", "a", T0, T0), (2, "neutral", "b", T0, T0 + 9 * day),
            (3, "neutral", "c", T0, T0 - 5 * day), (4, "negative", "d", T0, T0 + 10 * day),
            (1, "neutral", "a", T0, T0)]
    for row in rows:
        spark.createDataFrame([row], CORPUS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(CORPUS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    daily_sentiment_stream(stream, f"{folder}/daily", f"{folder}/ck").awaitTermination()
    counts = {r.customer_sentiment: r.n
              for r in read_daily_sentiment(spark, f"{folder}/daily").collect()}
    assert counts == {"neutral": 3, "negative": 1}
    assert len(spark.read.parquet(f"{folder}/daily").inputFiles()) <= len(rows)


def test_daily_counts_resume(spark):
    """A stream that stops and starts again still knows the conversations it has counted."""
    folder = new_folder(spark, "test-resume")
    arrivals = [[(1, "neutral", "a", T0, T0), (2, "positive", "b", T0, T0)],
                [(2, "positive", "b", T0, T0), (3, "neutral", "c", T0, T0)]]
    for rows in arrivals:
        spark.createDataFrame(rows, CORPUS).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(CORPUS).parquet(f"{folder}/in")
        daily_sentiment_stream(stream, f"{folder}/daily", f"{folder}/ck").awaitTermination()
    counts = {r.customer_sentiment: r.n
              for r in read_daily_sentiment(spark, f"{folder}/daily").collect()}
    assert counts == {"neutral": 2, "positive": 1}


def test_compacted_log_has_the_newest_rows(spark):
    folder = new_folder(spark, "test-compact")
    for batch_id, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c")]]):
        write_batch(spark.createDataFrame(rows, "key int, value string"), batch_id, f"{folder}/log")
    assert compact(spark, f"{folder}/log", f"{folder}/compacted", ["key"]) == 1
    rows = read_latest(spark, f"{folder}/compacted", ["key"]).collect()
    assert sorted(map(tuple, rows)) == [(1, "a"), (2, "c")]


def test_daily_sums_of_different_partitions_are_made_in_different_tasks(spark, monkeypatch):
    folder, plans = new_folder(spark, "test-daily-tasks"), []
    spark.createDataFrame([(1, "neutral", "x", T0, T0)], CORPUS).write.parquet(f"{folder}/in")

    def write(batch, *place):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        write_batch(batch, *place)

    monkeypatch.setattr(corpus_stream, "write_batch", write)
    daily_sentiment_stream(spark.readStream.schema(CORPUS).parquet(f"{folder}/in"), f"{folder}/out",
                           f"{folder}/ck").awaitTermination()
    assert plans and not any("Coalesce" in plan for plan in plans)
