"""Exact, repeatable 0-based ranks without sending a whole class through one task.

A plain ``row_number().over(Window.partitionBy(label).orderBy(...))`` puts every row of a class
into one task. Here rows are first cut into buckets by an expression that never decreases along
the sort order (a prefix of a hash, or a key range). Only the small table of bucket sizes is
ranked as a whole; it becomes per-bucket offsets that are broadcast back, and rows are numbered
inside their own (partition, bucket) window. The broadcast table has at most
(partition values) x (buckets) rows, a bound fixed by the caller's parameters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.sources.workspace import materialize


def bucket_offsets(df: DataFrame, part_cols: Sequence[str], bucket_col: str) -> DataFrame:
    """Rows per (partition, bucket) with ``_offset`` = rows in earlier buckets of the partition."""
    w = Window.partitionBy(*part_cols).orderBy(bucket_col)
    counts = df.groupBy(*part_cols, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(*part_cols, bucket_col, "_n",
                         (F.sum("_n").over(w) - F.col("_n")).alias("_offset"))


def bucketed_rank(df: DataFrame, part_cols: Sequence[str], order_cols: Sequence[Column | str],
                  bucket: Column, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: the 0-based position of each row within ``part_cols`` in
    ``order_cols`` order. ``bucket`` must not decrease along that order, and the order must be
    total (unique) for the ranks to be repeatable."""
    part_cols = list(part_cols)
    b = df.withColumn("_bucket", bucket)
    offsets = bucket_offsets(b, part_cols, "_bucket").drop("_n")
    rw = Window.partitionBy(*part_cols, "_bucket").orderBy(*order_cols)
    return (b.join(F.broadcast(offsets), [*part_cols, "_bucket"])
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(rw) - F.lit(1))
            .drop("_bucket", "_offset"))


def key_bounds(df: DataFrame, key_col: str, rows_per_bucket: int = 1_000_000,
               min_buckets: int = 64) -> list[float]:
    """Lowest keys of ranges with about as many rows each; very common keys are among them."""
    n = df.count()
    buckets = max(min_buckets, -(-n // rows_per_bucket))
    bounds = df.select(F.col(key_col).cast("double").alias("k")).approxQuantile(
        "k", [i / buckets for i in range(buckets)], 0.25 / buckets)
    return sorted(set(bounds))


def key_range_bucket(df: DataFrame, key_col: str, rows_per_bucket: int = 1_000_000,
                     min_buckets: int = 64) -> Column:
    """Key-range bucket, non-decreasing in the key, with about as many rows in each bucket.

    Bounds are approximate quantiles of the key, so outlying or clustered keys leave the buckets
    even."""
    return range_bucket(key_col, key_bounds(df, key_col, rows_per_bucket, min_buckets))


def range_bucket(key_col: str, bounds: Sequence[float]) -> Column:
    """Number of the range that holds the key. The sorted bounds are literals in two levels, which
    keeps the search for a row's bucket short."""
    if not bounds:
        return F.lit(0)
    size = math.isqrt(len(bounds) - 1) + 1
    groups = [bounds[i:i + size] for i in range(0, len(bounds), size)]
    key = F.col(key_col).cast("double")

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= key))

    group = F.greatest(passed(F.lit([each[0] for each in groups])), F.lit(1))
    within = F.element_at(F.array(*[F.lit(each) for each in groups]), group)
    return ((group - 1) * size + passed(within)).cast("int")


def key_order_rank(df: DataFrame, order_cols: Sequence[str], part_cols: Sequence[str] = (),
                   rank_col: str = "rank", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """0-based rank in ascending ``order_cols`` order, bucketed by ranges of the first column.
    The input is written once, as it is read three times (key range, bucket sizes, rows)."""
    df = materialize(df, "ranked-rows")
    bucket = key_range_bucket(df, order_cols[0], rows_per_bucket)
    return bucketed_rank(df, part_cols, order_cols, bucket, rank_col)
