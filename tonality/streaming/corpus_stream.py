"""Continuous corpus preparation and daily sentiment counts over an arriving export stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.functions.labels import is_valid_label
from tonality.functions.text import normalize_text, text_length
from tonality.operators.analysis import utc_date
from tonality.operators.corpus import validate_labels
from tonality.streaming.sinks import read_latest, start_with_disk_state, write_batch


def prepare_stream(export: DataFrame, corpus_path: str, quarantine_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate and clean each micro-batch: rows with a class-name label go to the corpus log
    with ``processed_text`` and ``text_length``; other rows go to quarantine with the reason.
    Repeated deliveries collapse by key when the corpus is read (``read_prepared``)."""
    cols = export.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_labels(batch.dropDuplicates(["conv_key"]))
        ok = checked.where(F.col("status") == "ok").select(
            *cols, normalize_text("conversation").alias("processed_text"),
            text_length("conversation").alias("text_length"))
        bad = checked.where(F.col("status") == "quarantined").select(*cols, "reason")
        write_batch(ok, batch_id, corpus_path)
        write_batch(bad, batch_id, quarantine_path)

    w = export.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_prepared(spark: SparkSession, corpus_path: str) -> DataFrame:
    """The prepared corpus: one row per conversation key."""
    return read_latest(spark, corpus_path, ["conv_key"])


def daily_sentiment_stream(export: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running counts per (UTC day of ``created_at``, sentiment) of labelled conversations.

    The stream's state remembers the keys seen so far, on the executors' disks and in the checkpoint,
    so a conversation counts once, however late it arrives and however often. Each micro-batch
    writes only what it adds to the counts; one that is replayed replaces what it wrote before."""
    labelled = export.where(is_valid_label("customer_sentiment"))
    fresh = labelled.select("conv_key", "customer_sentiment", utc_date("created_at").alias("day")) \
        .dropDuplicates(["conv_key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("day", "customer_sentiment").agg(F.count(F.lit(1)).alias("n"))
        # A coalesced task would hold the sums of all partitions at once.
        write_batch(added.repartition(1), batch_id, out_path)

    w = fresh.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return start_with_disk_state(w, export.sparkSession)


def read_daily_sentiment(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: what all micro-batches added for every (day, sentiment)."""
    return spark.read.parquet(out_path).groupBy("day", "customer_sentiment").agg(
        F.sum("n").alias("n"))
