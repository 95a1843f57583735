"""Splitting, rebalancing, weighting, drawing, shuffling and batching of training rows.

Every random choice is a hash of the seed and the row's identity (see ``functions.hashing``),
so results do not depend on partitioning, and ranks come from ``operators.ranking`` so that no
class or epoch is funnelled through a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions.arrays import floor_div
from tonality.functions.hashing import hash52, hash_bucket, unit_hash
from tonality.operators.ranking import bucket_offsets, bucketed_rank, key_order_rank
from tonality.sources.workspace import materialize

BATCH_SIZE = 16


# --------------------------------------------------------------------------- split
def split_quotas(class_counts: dict[str, int], val_share: float = 0.2) -> dict[str, tuple[int, int]]:
    """(train, validation) rows per class for an exact stratified split.

    Validation gets ``ceil(share * N)`` rows. Class c gets ``floor(n_c * n_train / N)`` training
    places; leftover places go to the largest remainders, ties by class name ascending.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    n_val = math.ceil(Fraction(str(val_share)) * n)
    n_train = n - n_val
    floors = {c: (k * n_train) // n for c, k in class_counts.items()}
    rema = {c: (k * n_train) % n for c, k in class_counts.items()}
    left = n_train - sum(floors.values())
    for c in sorted(class_counts, key=lambda c: (-rema[c], c))[:left]:
        floors[c] += 1
    return {c: (floors[c], class_counts[c] - floors[c]) for c in class_counts}


def stratified_split(df: DataFrame, class_col: str = "customer_sentiment",
                     key_col: str = "conv_key", val_share: float = 0.2, seed: int = 42,
                     split_col: str = "split", bucket_bits: int = 14) -> DataFrame:
    """Adds ``split_col`` = train or validation with exact per-class quotas.

    Within a class, rows are ordered by ``hash52(seed:key)`` then key, and the lowest ranks go
    to validation. Rows are bucketed by the hash prefix; buckets lying wholly below or above a
    class's cut are labelled from a small broadcast table with no shuffle, and only the one
    boundary bucket per class is numbered with a window. Keys must be unique (drop exact
    repeats first).
    """
    # The rows are used four times (class counts, bucket offsets and the two halves of the
    # result), so they are hashed and written once rather than recomputed from the source.
    hashed = materialize(df.withColumn("_h", hash52(F.lit(seed), F.col(key_col)))
                         .withColumn("_b", hash_bucket(F.col("_h"), bucket_bits)), "split-rows")
    counts = {r[0]: r[1] for r in hashed.groupBy(class_col).count().collect()}
    quotas = split_quotas(counts, val_share)
    if not quotas:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    n_val = F.create_map(*[x for c, (_, v) in quotas.items() for x in (F.lit(c), F.lit(v))])

    buckets = (bucket_offsets(hashed, [class_col], "_b")
               .withColumn("_nval", n_val[F.col(class_col)])
               .withColumn("_state",
                           F.when(F.col("_offset") + F.col("_n") <= F.col("_nval"), "validation")
                           .when(F.col("_offset") >= F.col("_nval"), "train")
                           .otherwise("edge"))
               .select(class_col, "_b", "_offset", "_nval", "_state"))
    tagged = hashed.join(F.broadcast(buckets), [class_col, "_b"])
    whole = tagged.where(F.col("_state") != "edge").withColumn(split_col, F.col("_state"))
    rw = F.row_number().over(
        Window.partitionBy(class_col, "_b").orderBy("_h", key_col))
    edge = (tagged.where(F.col("_state") == "edge")
            .withColumn(split_col, F.when(F.col("_offset") + rw - 1 < F.col("_nval"),
                                          F.lit("validation")).otherwise(F.lit("train"))))
    cols = [c for c in df.columns] + [split_col]
    return whole.select(cols).unionByName(edge.select(cols))


def split_by_cuts(rows: DataFrame, keys: DataFrame, class_col: str = "customer_sentiment",
                  key_col: str = "conv_key", val_share: float = 0.2, seed: int = 42,
                  split_col: str = "split") -> DataFrame:
    """The labels of ``stratified_split`` for wide rows, without shuffling or copying them.

    ``keys`` holds class and key of the rows, each key once. Only it is split; the last validation
    row of each class in the split's order is its cut, and rows are compared with their class's
    cut. Repeats of a key get the same label."""
    place = F.struct(hash52(F.lit(seed), F.col(key_col)).alias("h"), F.col(key_col).alias("k"))
    split = stratified_split(keys.select(class_col, key_col), class_col, key_col, val_share, seed)
    cuts = split.where(F.col(split_col) == "validation").groupBy(class_col).agg(
        F.max(place).alias("_cut"))
    return rows.join(F.broadcast(cuts), class_col, "left").withColumn(
        split_col, F.when(place <= F.col("_cut"), "validation").otherwise("train")).drop("_cut")


# --------------------------------------------------------------------------- rebalance
def oversample(df: DataFrame, class_col: str = "label", rare_value=0, extra_copies: int = 3,
               copy_col: str = "copy") -> DataFrame:
    """Each row of the rare class appears ``1 + extra_copies`` times (copy 0..), others once
    with copy 0. A generator per row: no shuffle."""
    n = F.when(F.col(class_col) == F.lit(rare_value), F.lit(extra_copies)).otherwise(F.lit(0))
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), n)))


def class_weights(df: DataFrame, label_col: str = "label", boost_label: int = 0,
                  boost: float = 1.5) -> DataFrame:
    """Balanced weights ``N / (K * n_c)`` over the rows given (count after oversampling), the
    boosted class multiplied by ``boost``. One row per class present: label, n, weight."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    k = F.count(F.lit(1)).over(whole)
    factor = F.when(F.col(label_col) == F.lit(boost_label), F.lit(boost)).otherwise(F.lit(1.0))
    return counts.select(F.col(label_col).cast("int").alias("label"), "n",
                         (total / (k * F.col("n")) * factor).cast("double").alias("weight"))


def attach_weights(df: DataFrame, weights: DataFrame, label_col: str = "label") -> DataFrame:
    """Each row gets its class weight. The weights table has one row per class, so it is
    broadcast and the rows are not shuffled."""
    w = weights.select(F.col("label").alias(label_col), "weight")
    return df.join(F.broadcast(w), label_col)


# --------------------------------------------------------------------------- draws
def weighted_sample(spark: SparkSession, df: DataFrame, weights: DataFrame, epochs: int = 15,
                    seed: int = 1337, key_cols: Sequence[str] = ("conv_key", "copy"),
                    label_col: str = "label", rows_per_task: int = 1_000_000,
                    bucket_bits: int = 12, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per epoch, exactly N draws with replacement, N = rows of ``df``, each picking a row with
    probability proportional to its class weight.

    Weights are constant within a class, so draw d of epoch e hashes (seed, e, d) twice: one
    hash picks the class by cumulative class mass, the other a uniform rank inside the class.
    Rows are ranked within their class by a hash of their identity, and the draws join the
    ranked rows on (label, rank); both sides are spread across the cluster.
    Output: epoch, draw, the key columns and label.
    """
    keys = list(key_cols)
    df = materialize(df.select(*keys, label_col), "draw-rows")
    stats = (df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
             .join(F.broadcast(weights.select(F.col("label").alias(label_col), "weight")),
                   label_col).orderBy(label_col).collect())
    n_rows = sum(r["n"] for r in stats)
    if n_rows == 0:
        return spark.createDataFrame(
            [], "epoch int, draw bigint, " + ", ".join(f"{k} {t}" for k, t in
                                                       zip(keys, [df.schema[k].dataType.simpleString() for k in keys]))
            + f", {label_col} int")
    mass = [r["weight"] * r["n"] for r in stats]
    total = sum(mass)

    ident = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    h = hash52(F.lit(seed), F.lit("row"), ident)
    ranked = bucketed_rank(df.select(*keys, label_col).withColumn("_h", h), [label_col],
                           ["_h", *keys], hash_bucket(F.col("_h"), bucket_bits), "_rank").drop("_h")

    u = F.col("_class_hash")
    pick, n_of = None, None
    acc = 0.0
    for i, r in enumerate(stats):
        acc += mass[i]
        bound = F.lit(acc / total) if i < len(stats) - 1 else F.lit(2.0)
        pick = (F.when(u < bound, F.lit(r[label_col])) if pick is None
                else pick.when(u < bound, F.lit(r[label_col])))
        n_of = (F.when(F.col(label_col) == F.lit(r[label_col]), F.lit(r["n"])) if n_of is None
                else n_of.when(F.col(label_col) == F.lit(r[label_col]), F.lit(r["n"])))
    total_draws = epochs * n_rows
    parts = max(spark.sparkContext.defaultParallelism, -(-total_draws // rows_per_task))
    draws = (spark.range(0, total_draws, 1, parts)
             .select(floor_div("id", n_rows).cast("int").alias("epoch"),
                     (F.col("id") % F.lit(n_rows)).alias("draw"))
             # Generated columns are computed once; plain ones would be copied into each filter.
             .select("epoch", "draw", F.inline(F.array(F.struct(*(
                 unit_hash(F.lit(seed), F.col("epoch"), F.col("draw"), F.lit(use))
                 .alias(f"_{use}_hash") for use in ("class", "row"))))))
             .withColumn(label_col, pick.cast("int"))
             .withColumn("_rank", F.floor(F.col("_row_hash") * n_of).cast("bigint"))
             .drop("_class_hash", "_row_hash"))
    # A class with few rows receives many draws per row, which would pile onto a few join
    # keys. Its ranked rows are counted above, so classes under ``broadcast_rows`` rows are
    # joined by broadcast; larger classes spread their draws thinly and use a shuffled join.
    small = [r[label_col] for r in stats if r["n"] <= broadcast_rows]
    in_small = F.col(label_col).isin(small) if small else F.lit(False)
    joined = draws.where(in_small).join(F.broadcast(ranked.where(in_small)), [label_col, "_rank"])
    if len(small) < len(stats):
        joined = joined.unionByName(
            draws.where(~in_small).join(ranked.where(~in_small), [label_col, "_rank"]))
    return (joined
            .select("epoch", "draw", *keys, label_col))


def shuffle_epochs(df: DataFrame, epochs: int = 10, seed: int = 1337,
                   key_cols: Sequence[str] = ("conv_key", "copy"), batch_size: int = BATCH_SIZE,
                   bucket_bits: int = 12) -> DataFrame:
    """A seeded permutation of all rows for each epoch: position 0..N-1 ordered by
    ``hash52(seed, epoch, key, copy)``, and batch_id = position div batch_size."""
    keys = list(key_cols)
    ident = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    per_epoch = (materialize(df.select(*keys), "shuffle-rows")
                 .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
                 .withColumn("_h", hash52(F.lit(seed), F.col("epoch"), ident)))
    ranked = bucketed_rank(per_epoch, ["epoch"], ["_h", *keys],
                           hash_bucket(F.col("_h"), bucket_bits), "position")
    return ranked.select("epoch", *keys, "position",
                         floor_div("position", batch_size).alias("batch_id"))


def assign_batches(df: DataFrame, order_cols: Sequence[str] = ("conv_key", "copy"),
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches in ``order_cols`` order: batch_id = rank div B and pos_in_batch =
    rank mod B, the short last batch kept. Ranks are exact and partition-independent."""
    ranked = key_order_rank(df, list(order_cols))
    return (ranked.withColumn("batch_id", floor_div("rank", batch_size))
            .withColumn("pos_in_batch", (F.col("rank") % F.lit(batch_size)).cast("int"))
            .drop("rank"))


def limit_batches(df: DataFrame, n_batches: int = 10, batch_size: int = BATCH_SIZE,
                  key_col: str = "conv_key") -> DataFrame:
    """The first ``n_batches * batch_size`` rows by key with their batch number. A top-k
    (no full sort), then numbering of at most n*B rows."""
    top = df.orderBy(key_col).limit(n_batches * batch_size)
    rank = F.row_number().over(Window.orderBy(key_col)) - 1
    return top.withColumn("batch_no", floor_div(rank, batch_size).cast("int"))
