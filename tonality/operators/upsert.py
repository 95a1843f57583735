"""Keyed upserts of export batches into a corpus table, resumable after a stop.

Batches are applied in order of their batch value (for example the UTC day of ingestion). A
batch inserts new keys and replaces a key's row when its ordering column is later or equal;
since "latest wins" is associative, several consecutive batches can be merged in one commit
with the same result as applying them one by one.

The table is a snapshot plus a log. Each commit writes only its own batches' rows (one per
key) as log entry ``log/v=N``, then a progress row naming version N and its last batch; every
``commits_per_snapshot`` commits the snapshot and the log since it are folded into a new
snapshot ``snap/v=N``. A commit therefore costs the size of its batches, not of the corpus,
and a full rewrite happens only at a snapshot. A stop between writing data and its progress
row leaves the previous version current: readers ignore entries newer than the last progress
row, and a rerun rewrites them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_latest(rows: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (rows tying on it are exact
    repeats). A partial aggregate, so a key with many versions is combined map-side."""
    cols = rows.columns
    best = rows.groupBy(key_col).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_progress(spark: SparkSession, target: str):
    """(version, last_batch, snapshot version) of the latest commit, or (0, None, 0) before
    the first."""
    path = f"{target}/_progress"
    if not _exists(spark, path):
        return 0, None, 0
    row = spark.read.parquet(path).orderBy(F.desc("version")).first()
    return (row["version"], row["last_batch"], row["snapshot"]) if row else (0, None, 0)


def _committed(spark: SparkSession, target: str, version: int, snapshot: int,
               cols: list[str] | None = None) -> DataFrame | None:
    """Rows of the snapshot and of the log entries committed after it, not yet merged."""
    parts = []
    if snapshot > 0:
        parts.append(spark.read.parquet(f"{target}/snap/v={snapshot}"))
    if version > snapshot:
        log = (spark.read.parquet(f"{target}/log")
               .where(F.col("v").between(snapshot + 1, version)).drop("v"))
        parts.append(log)
    if not parts:
        return None
    out = parts[0] if cols is None else parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p if cols is None else p.select(*cols))
    return out


def read_target(spark: SparkSession, target: str, key_col: str = "conv_key",
                order_col: str = "ingested_at") -> DataFrame:
    """The table as of the last commit: the newest row per key over the snapshot and the log
    entries committed after it."""
    version, _, snapshot = read_progress(spark, target)
    if version == 0:
        raise FileNotFoundError(f"no committed version under {target}")
    rows = _committed(spark, target, version, snapshot)
    return rows if version == snapshot else keep_latest(rows, key_col, order_col)


def apply_batches(spark: SparkSession, source: DataFrame, target: str, batch: Column,
                  key_col: str = "conv_key", order_col: str = "ingested_at",
                  batches_per_commit: int = 31, max_commits: int | None = None,
                  commits_per_snapshot: int = 4) -> int:
    """Apply the batches of ``source`` that come after the last committed one, in batch order,
    ``batches_per_commit`` at a time. Returns the number of commits made. ``max_commits``
    stops early (a controlled stop, as after a failure)."""
    cols = source.columns
    tagged = source.withColumn("_batch", batch)
    version, last, snapshot = read_progress(spark, target)
    is_time = source.schema[order_col].dataType.typeName() == "timestamp"
    order = F.unix_micros(order_col) if is_time else F.col(order_col)
    pending = tagged.groupBy("_batch").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    if last is not None:
        pending = pending.where(F.col("_batch") > F.lit(last))
    todo = pending.orderBy("_batch").collect()
    commits = 0
    for i in range(0, len(todo), batches_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = [r["_batch"] for r in todo[i:i + batches_per_commit]]
        rows = keep_latest(_within(tagged, order_col, is_time, todo[i:i + batches_per_commit])
                           .where(F.col("_batch").between(chunk[0], chunk[-1]))
                           .select(*cols), key_col, order_col)
        version += 1
        (rows.withColumn("v", F.lit(version)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("v")
         .parquet(f"{target}/log"))
        if version - snapshot >= commits_per_snapshot:
            merged = _committed(spark, target, version, snapshot, cols)
            keep_latest(merged, key_col, order_col).write.mode("overwrite").parquet(
                f"{target}/snap/v={version}")
            snapshot = version
        spark.createDataFrame([(version, chunk[-1], snapshot)],
                              "version long, last_batch " + _sql_type(tagged, "_batch")
                              + ", snapshot long").write.mode("append").parquet(
            f"{target}/_progress")
        commits += 1
    return commits


def _within(tagged: DataFrame, order_col: str, is_time: bool, batches: list) -> DataFrame:
    """Rows in the range of ``order_col`` that the batches span. Unlike a condition on the computed
    batch, this one reaches the scan, so a commit need not read the whole source again."""
    lows, highs = [r["low"] for r in batches], [r["high"] for r in batches]
    if None in lows:
        return tagged
    low, high = (F.timestamp_micros(F.lit(v)) if is_time else F.lit(v)
                 for v in (min(lows), max(highs)))
    return tagged.where(F.col(order_col).isNull() | F.col(order_col).between(low, high))


def _sql_type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
