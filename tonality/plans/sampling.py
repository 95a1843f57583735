"""Sampling jobs: exact stratified split, oversampling, class weights, weighted draws, epoch
shuffles and batches over the training corpus. Every job takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions.text import text_length
from tonality.operators import corpus, sampling
from tonality.plans import sql_fragments as q
from tonality.sources.tables import read_table

TRAIN_TABLE = "support_conversations"


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training corpus: exact repeats once, valid labels, with the ``label`` id."""
    return corpus.training_rows(read_table(spark, root, TRAIN_TABLE))


def oversampled_set(spark: SparkSession, root: str) -> DataFrame:
    return sampling.oversample(training_set(spark, root).select("conv_key", "label"))


def stratified_split_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exact 80/20 stratified split of the training corpus."""
    return sampling.stratified_split(
        training_set(spark, root).select("conv_key", "customer_sentiment"), seed=seed)


def split_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and class after the exact split."""
    return (stratified_split_job(spark, root)
            .groupBy("split", "customer_sentiment").agg(F.count(F.lit(1)).alias("n")))


def split_class_profile(train: DataFrame, seed: int = 42) -> DataFrame:
    """Rows, raw length totals and training weight per (split, label) after an exact split and
    oversampling of the training positives. ``train`` has one row per key with
    ``customer_sentiment``, ``label`` and ``chars``, the raw text length."""
    split = sampling.stratified_split(
        train.select("conv_key", "customer_sentiment", "label", "chars"), seed=seed)
    is_train = F.col("split") == "train"
    copies = F.when(is_train & (F.col("label") == 0), F.lit(4)).otherwise(F.lit(1))
    per = (split.groupBy("split", "label")
           .agg(F.sum(copies).cast("bigint").alias("n_rows"),
                F.sum(F.col("chars") * copies).cast("bigint").alias("total_chars"),
                F.sum(F.when(F.col("chars").isNotNull(), copies)).alias("_n_chars")))
    train_w = Window.partitionBy("split")
    n_total = F.sum("n_rows").over(train_w)
    k = F.count(F.lit(1)).over(train_w)
    boost = F.when(F.col("label") == 0, F.lit(1.5)).otherwise(F.lit(1.0))
    weight = F.when(F.col("split") == "train", n_total / (k * F.col("n_rows")) * boost)
    return per.select("split", "label", "n_rows", "total_chars",
                      (F.col("total_chars") / F.col("_n_chars")).alias("mean_chars"),
                      weight.cast("double").alias("weight"))


def split_class_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """After cleaning and an exact split: rows, lengths and training weight per split and class."""
    # The length is taken before de-duplication, so no text is shuffled.
    rows = corpus.labelled_rows(read_table(spark, root, TRAIN_TABLE)).select(
        "conv_key", "customer_sentiment", "label", text_length("conversation").alias("chars"))
    return split_class_profile(corpus.drop_exact_repeats(rows))


def oversample_job(spark: SparkSession, root: str) -> DataFrame:
    """Positive rows copied to four in all; others once."""
    return oversampled_set(spark, root).select("conv_key", "copy", "label")


def class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weights after oversampling, positive boosted 1.5 times."""
    return sampling.class_weights(oversampled_set(spark, root))


def attach_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Every oversampled row with its class weight."""
    rows = oversampled_set(spark, root)
    return sampling.attach_weights(rows, sampling.class_weights(rows)).select(
        "conv_key", "copy", "label", "weight")


def weighted_sample_job(spark: SparkSession, root: str, epochs: int = 15,
                        seed: int = 1337) -> DataFrame:
    """Per epoch, N weighted draws with replacement from the oversampled set."""
    rows = oversampled_set(spark, root)
    return sampling.weighted_sample(spark, rows, sampling.class_weights(rows), epochs, seed)


def assign_batches_job(spark: SparkSession, root: str, batch_size: int = 16) -> DataFrame:
    """Consecutive batches of the oversampled set in (conv_key, copy) order."""
    return sampling.assign_batches(oversampled_set(spark, root), batch_size=batch_size).select(
        "conv_key", "copy", "batch_id", "pos_in_batch")


def shuffle_epochs_job(spark: SparkSession, root: str, epochs: int = 10,
                       seed: int = 1337) -> DataFrame:
    """A seeded order of the oversampled set per fine-tuning epoch, in batches of 16."""
    return sampling.shuffle_epochs(oversampled_set(spark, root), epochs, seed)


def limit_batches_job(spark: SparkSession, root: str, n_batches: int = 10,
                      batch_size: int = 16) -> DataFrame:
    """The first n batches of the test corpus by key, as a quick benchmark input."""
    test = corpus.drop_exact_repeats(read_table(spark, root, "holdout_conversations"))
    return sampling.limit_batches(test.select("conv_key"), n_batches, batch_size)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements restating the split and rebalancing rules with plain windows.
SPLIT_CTES = f"""
{q.TRAIN_ROWS},
c AS (SELECT customer_sentiment, count(*) AS n_c FROM train GROUP BY 1),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS n_val FROM c),
fl AS (SELECT customer_sentiment, n_c, (n_c * (n - n_val)) // n AS f,
              (n_c * (n - n_val)) % n AS rem, n - n_val AS n_train FROM c, tot),
quota AS (SELECT customer_sentiment, n_c,
                 f + CASE WHEN row_number() OVER (ORDER BY rem DESC, customer_sentiment)
                               <= n_train - sum(f) OVER () THEN 1 ELSE 0 END AS train_c FROM fl),
ranked AS (SELECT train.*, row_number() OVER (
                    PARTITION BY customer_sentiment
                    ORDER BY {q.hash52("'42:' || conv_key")}, conv_key) - 1 AS rk FROM train),
split AS (SELECT ranked.*, CASE WHEN rk < n_c - train_c THEN 'validation' ELSE 'train' END AS split
          FROM ranked JOIN quota USING (customer_sentiment))"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT conv_key, customer_sentiment, split FROM split"

SPLIT_SIZES_SQL = (f"WITH {SPLIT_CTES} SELECT split, customer_sentiment, count(*) AS n "
                   "FROM split GROUP BY 1, 2")

SPLIT_CLASS_PROFILE_SQL = f"""
WITH {SPLIT_CTES},
s AS (SELECT split, label, length(conversation) AS chars,
             CASE WHEN split = 'train' AND label = 0 THEN 4 ELSE 1 END AS copies FROM split),
p AS (SELECT split, label, sum(copies) AS n_rows, sum(chars * copies) AS total_chars,
             sum(CASE WHEN chars IS NOT NULL THEN copies END) AS n_chars FROM s GROUP BY 1, 2)
SELECT split, label, CAST(n_rows AS BIGINT) AS n_rows, CAST(total_chars AS BIGINT) AS total_chars,
       CAST(total_chars AS DOUBLE) / n_chars AS mean_chars,
       CASE WHEN split = 'train' THEN CAST(sum(n_rows) OVER (PARTITION BY split) AS DOUBLE)
            / (count(*) OVER (PARTITION BY split) * n_rows)
            * CASE WHEN label = 0 THEN 1.5 ELSE 1.0 END END AS weight
FROM p"""

_OVERSAMPLED = f"""
{q.TRAIN_ROWS},
o AS (SELECT conv_key, CAST(copy AS INTEGER) AS copy, label FROM train,
      range(CASE WHEN label = 0 THEN 4 ELSE 1 END) AS r(copy)),
w AS (SELECT label, count(*) AS n, CAST(sum(count(*)) OVER () AS DOUBLE)
             / (count(*) OVER () * count(*)) * CASE WHEN label = 0 THEN 1.5 ELSE 1.0 END AS weight
      FROM o GROUP BY label)"""

OVERSAMPLE_SQL = f"WITH {_OVERSAMPLED} SELECT conv_key, copy, label FROM o"

CLASS_WEIGHTS_SQL = f"WITH {_OVERSAMPLED} SELECT label, n, weight FROM w"

ATTACH_WEIGHTS_SQL = (f"WITH {_OVERSAMPLED} SELECT conv_key, copy, label, weight "
                      "FROM o JOIN w USING (label)")

ASSIGN_BATCHES_SQL = f"""
WITH {_OVERSAMPLED},
r AS (SELECT conv_key, copy, row_number() OVER (ORDER BY conv_key, copy) - 1 AS rk FROM o)
SELECT conv_key, copy, CAST(rk // 16 AS BIGINT) AS batch_id, CAST(rk % 16 AS INTEGER) AS pos_in_batch
FROM r"""

SHUFFLE_EPOCHS_SQL = f"""
WITH {_OVERSAMPLED},
e AS (SELECT CAST(epoch AS INTEGER) AS epoch, conv_key, copy FROM o, range(10) AS t(epoch)),
r AS (SELECT epoch, conv_key, copy, row_number() OVER (
        PARTITION BY epoch ORDER BY {q.hash52("'1337:' || epoch || ':' || conv_key || ':' || copy")},
        conv_key, copy) - 1 AS position FROM e)
SELECT epoch, conv_key, copy, CAST(position AS BIGINT) AS position,
       CAST(position // 16 AS BIGINT) AS batch_id FROM r"""

LIMIT_BATCHES_SQL = """
WITH t AS (SELECT DISTINCT conv_key FROM holdout_conversations ORDER BY conv_key LIMIT 160)
SELECT conv_key, CAST((row_number() OVER (ORDER BY conv_key) - 1) // 16 AS INTEGER) AS batch_no
FROM t"""

ORACLE_SQL = {
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "split_class_profile": SPLIT_CLASS_PROFILE_SQL,
    "oversample": OVERSAMPLE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "attach_weights": ATTACH_WEIGHTS_SQL,
    "assign_batches": ASSIGN_BATCHES_SQL,
    "shuffle_epochs": SHUFFLE_EPOCHS_SQL,
    "limit_batches": LIMIT_BATCHES_SQL,
}
