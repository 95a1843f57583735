"""Continuous scoring of arriving conversation vectors with one stored head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.operators.vectors import Head, score_heads
from tonality.streaming.sinks import write_batch


def score_stream(vectors: DataFrame, head: Head, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Scores every non-null vector as it arrives (JVM-side head expression) and upserts by
    conversation; the reader keeps the score of the newest vector."""
    if head.problems:
        raise ValueError(f"head {head.name} is incomplete: {'; '.join(head.problems)}")
    scored = score_heads(vectors.where(F.col("vec").isNotNull()), [head], "vec",
                         ["conv_key", "backbone", "computed_at"]).drop("model_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out_path)

    w = scored.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per conversation, scored from its latest vector (latest computed_at, then the
    smallest backbone name)."""
    rows = spark.read.parquet(out_path)
    best = rows.groupBy("conv_key").agg(F.min_by(
        F.struct("logits", "prediction", "computed_at"),
        F.struct((-F.unix_micros("computed_at")).alias("t"), F.col("backbone").alias("b"),
                 (-F.col("batch_id")).alias("n"))).alias("r"))
    return best.select("conv_key", "r.logits", "r.prediction", "r.computed_at")
