"""Whole preparation jobs: corpus preparation with quarantine and split outputs, the CSV round
trip, batch upserts of exports, and the epoch tables a from-scratch trainer reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonality.functions.arrays import floor_div, length_mask, pad_ids
from tonality.functions.text import normalize_text, text_length
from tonality.operators import corpus, sampling, tokens
from tonality.operators.analysis import utc_date
from tonality.operators.upsert import apply_batches, read_target
from tonality.plans import sql_fragments as q
from tonality.plans.sampling import SPLIT_CTES
from tonality.sources.csv_files import read_csv, write_csv
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)

CORPUS_COLUMNS = ["conv_key", "customer_id", "issue_area", "issue_category", "product_category",
                  "channel", "conversation", "customer_sentiment", "created_at", "ingested_at"]


def split_training(train: DataFrame, quarantine: str, seed: int = 42,
                   val_share: float = 0.2) -> DataFrame:
    """The training corpus, validated, cleaned and split into train and validation. Rows whose label
    is not a class name are written to ``quarantine`` (overwritten) with the reason."""
    corpus.require_columns(train, "conversation", "customer_sentiment")
    checked = corpus.validate_labels(train)
    (corpus.drop_exact_repeats(checked.where(F.col("status") == "quarantined"))
     .drop("label", "status").write.mode("overwrite").parquet(quarantine))
    good = corpus.drop_exact_repeats(checked.where(F.col("status") == "ok"))
    split = sampling.split_by_cuts(good.drop("label", "status", "reason"), good,
                                   val_share=val_share, seed=seed)
    return split.select(*train.columns, text_length("conversation").alias("text_length"),
                        normalize_text("conversation").alias("processed_text"), "split")


def prepare_corpus(spark: SparkSession, train: DataFrame, test: DataFrame, out: str,
                   seed: int = 42, val_share: float = 0.2) -> DataFrame:
    """Validate, clean, normalise and split, writing ``out/corpus`` partitioned by split
    (train, validation, test; overwritten, so a rerun gives the same output) and
    ``out/quarantine`` (training rows whose label is not a class name, with the reason).
    Returns the written corpus."""
    corpus.require_columns(test, "conversation", "customer_sentiment")
    train_out = split_training(train, f"{out}/quarantine", seed, val_share)
    test_out = corpus.drop_exact_repeats(test).select(
        *train.columns, F.lit(None).cast("int").alias("text_length"),
        normalize_text("conversation").alias("processed_text"), F.lit("test").alias("split"))
    (train_out.unionByName(test_out).write.mode("overwrite").partitionBy("split")
     .parquet(f"{out}/corpus"))
    return spark.read.parquet(f"{out}/corpus")


def prepare_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "prepared")
    return prepare_corpus(spark, read_table(spark, root, "support_conversations"),
                          read_table(spark, root, "holdout_conversations"), out)


def csv_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the training corpus as headed CSV and reads it back with the table's schema."""
    df = read_table(spark, root, "support_conversations")
    path = new_folder(spark, "csv")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def import_exports(spark: SparkSession, exports: str, schema: StructType, out: str) -> DataFrame:
    """Loads headed CSV exports by column name into ``out``, in one read of the files.

    ``out/usable=true`` is the corpus table; ``out/usable=false`` has the rows with values that do not
    fit their column's type, with their texts in ``original``. Fails if a file lacks the text or the
    label column. Returns all rows with ``bad_columns``, the columns whose value was lost."""
    rows = read_csv(spark, exports, schema, required=("conversation", "customer_sentiment"),
                    bad_columns="bad_columns", original="original")
    (rows.withColumn("usable", F.size("bad_columns") == 0).write.mode("overwrite")
     .partitionBy("usable").parquet(out))
    return spark.read.parquet(out).select(*schema.names, "bad_columns")


def upsert_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    """Applies the export's daily ingestion batches, in order, to an empty corpus table."""
    target = new_folder(spark, "corpus-upsert")
    apply_batches(spark, read_table(spark, root, "support_conversations"), target,
                  utc_date("ingested_at"))
    return read_target(spark, target)


def build_training_epochs(spark: SparkSession, train_split: DataFrame, out: str,
                          epochs: int = 15, seed: int = 1337, max_len: int = 256,
                          batch_size: int = 16) -> DataFrame:
    """Epoch tables for a from-scratch trainer from the training split (one row per key with
    ``label`` and ``processed_text``): positives copied to four, balanced weights with the
    positive boost, N weighted draws per epoch, batches of ``batch_size``, and BPE ids.

    Each text is tokenised once into ``out/tokens``; draws are joined to it by key. The
    result is written to ``out/epochs`` partitioned by epoch, in files of even size, and read back."""
    base = train_split.select("conv_key", "label", "processed_text")
    toks = tokens.tokenize_bpe(base, max_len=max_len).select(
        "conv_key", "n_tokens", "input_ids", "attention_mask")
    toks.write.mode("overwrite").parquet(f"{out}/tokens")
    rows = sampling.oversample(base.select("conv_key", "label"))
    weights = sampling.class_weights(rows)
    draws = sampling.weighted_sample(spark, rows, weights, epochs, seed)
    # Only real tokens travel with the draws; padding and masks are added again where rows are written.
    real = spark.read.parquet(f"{out}/tokens").select(
        "conv_key", "n_tokens",
        F.slice("input_ids", 1, F.least("n_tokens", F.lit(max_len))).alias("_ids"))
    table = (sampling.attach_weights(draws, weights).join(real, "conv_key")
             .hint("rebalance", "epoch")
             .select("epoch", "draw", floor_div("draw", batch_size).alias("batch_id"), "conv_key",
                     "label", "weight", pad_ids("_ids", max_len, tokens.EOT_ID).alias("input_ids"),
                     length_mask("n_tokens", max_len).alias("attention_mask")))
    (table.write.mode("overwrite").partitionBy("epoch")
     .parquet(f"{out}/epochs"))
    return spark.read.parquet(f"{out}/epochs").select(
        F.col("epoch").cast("int"), "draw", "batch_id", "conv_key", "label", "weight",
        "input_ids", "attention_mask")


def build_training_epochs_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "epochs")
    split = split_training(read_table(spark, root, "support_conversations"), f"{out}/quarantine")
    train = corpus.encode_labels(split.where(F.col("split") == "train")).select(
        "conv_key", "label", "processed_text")
    return build_training_epochs(spark, materialize(train, "training-split"), out)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements restating the preparation outputs.
_COLS = ", ".join(CORPUS_COLUMNS)

PREPARE_CORPUS_SQL = f"""WITH {SPLIT_CTES}
SELECT {_COLS}, CAST(length(conversation) AS INTEGER) AS text_length,
       {q.normalized('conversation')} AS processed_text, split FROM split
UNION ALL
SELECT {_COLS}, CAST(NULL AS INTEGER) AS text_length,
       {q.normalized('conversation')} AS processed_text, 'test' AS split
FROM (SELECT DISTINCT * FROM holdout_conversations)"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM support_conversations"

UPSERT_CONVERSATIONS_SQL = """SELECT DISTINCT ON (conv_key) * FROM support_conversations
ORDER BY conv_key, ingested_at DESC"""

ORACLE_SQL = {
    "prepare_corpus": PREPARE_CORPUS_SQL,
    "csv_round_trip": CSV_ROUND_TRIP_SQL,
    "upsert_conversations": UPSERT_CONVERSATIONS_SQL,
}
