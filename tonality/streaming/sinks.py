"""Keyed upsert sinks for micro-batches.

Each micro-batch is written to its own ``batch_id=N`` partition with dynamic overwrite, so a
batch replayed after a restart replaces its own earlier attempt instead of adding rows. Readers
take the newest row per key (by a chosen order, then by batch), which gives an upserted table
without rewriting earlier files; ``compact`` copies the current rows when the log has grown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Starts a stream that keeps its state in RocksDB, so that it need not fit in memory. A query
    takes its settings when it starts; the session's own is put back afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as partition ``batch_id``, replacing an earlier attempt."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def read_latest(spark: SparkSession, path: str, key_cols: Sequence[str],
                order: Sequence[Column] = (), schema: str | None = None) -> DataFrame:
    """The newest row per key across all written batches: greatest ``order`` values first
    (build descending orders by negating), then the latest batch."""
    reader = spark.read
    df = reader.parquet(path)
    cols = [c for c in df.columns if c != BATCH_COL]
    rank = F.struct(*order, F.col(BATCH_COL)) if order else F.col(BATCH_COL)
    best = df.groupBy(*key_cols).agg(F.max_by(F.struct(*cols), rank).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, path: str, target: str, key_cols: Sequence[str],
            order: Sequence[Column] = ()) -> int:
    """Write the newest row per key to a new log at ``target``, under the latest batch number, and
    return that number. A stream that goes on with ``target`` and its old checkpoint adds later
    batches to it; the old log stays for readers that still use it."""
    last = spark.read.parquet(path).agg(F.max(BATCH_COL)).first()[0]
    write_batch(read_latest(spark, path, key_cols, order), last, target)
    return last
