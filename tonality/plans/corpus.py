"""Corpus jobs over a folder of tables: validation, cleaning, profiling and analyses of the
support-conversation corpora. Every job takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.labels import CLASSES, is_valid_label
from tonality.functions.text import normalize_text, text_length
from tonality.operators import analysis, corpus, profile
from tonality.plans import sql_fragments as q
from tonality.sources.tables import read_table
from tonality.sources.workspace import new_folder

log = logging.getLogger(__name__)

TRAIN_TABLE = "support_conversations"
TEST_TABLE = "holdout_conversations"


def _train(spark, root):
    return read_table(spark, root, TRAIN_TABLE)


def _test(spark, root):
    return read_table(spark, root, TEST_TABLE)


def validate_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with its label id, status (ok / quarantined) and rejection reason."""
    return validate_labels(_train(spark, root), new_folder(spark, "validated"))


def validate_labels(rows: DataFrame, out: str) -> DataFrame:
    """Label id, status and rejection reason of each row. Writes the whole quarantined rows with
    their reasons to ``out/quarantine`` and the number of rows per status to ``out/counts``."""
    checked = corpus.validate_labels(rows)
    (checked.where("status = 'quarantined'").select(*rows.columns, "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    checked.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).write.mode(
        "overwrite").parquet(f"{out}/counts")
    return checked.select("conv_key", "customer_sentiment", "label", "status", "reason")


def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every row of both corpora, tagged with the table it came from."""
    def side(name):
        return read_table(spark, root, name).select(
            F.lit(name).alias("source"), "conv_key",
            normalize_text("conversation").alias("processed_text"))
    return side(TRAIN_TABLE).unionByName(side(TEST_TABLE))


def encode_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an exactly valid label, their class id and the name mapped back from it."""
    return encode_labels(_train(spark, root), new_folder(spark, "encoded"))


def encode_labels(rows: DataFrame, out: str) -> DataFrame:
    """Class ids of the rows with an exactly valid label. The number of rows whose label does not
    map is logged and written to ``out/unmapped``."""
    unmapped = corpus.count_unmapped(rows)
    log.info("%d labels do not map to a class", unmapped)
    rows.sparkSession.createDataFrame([(unmapped,)], "n_unmapped long").write.mode(
        "overwrite").parquet(f"{out}/unmapped")
    return corpus.encode_labels(rows).select("conv_key", "customer_sentiment", "label",
                                             "label_name")


def select_required_job(spark: SparkSession, root: str) -> DataFrame:
    """Key, text and label columns of the training corpus (fails if text or label is absent)."""
    return corpus.select_required(_train(spark, root))


def text_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Code-point length of every raw training conversation."""
    return _train(spark, root).select("conv_key", text_length("conversation").alias("text_length"))


def filter_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the rare positive class."""
    return corpus.filter_class(_train(spark, root), 0).select(
        "conv_key", "conversation", "customer_sentiment")


def distinct_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Sorted class ids present among valid training labels."""
    return corpus.distinct_classes(_train(spark, root))


def dedupe_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per conversation id of the training export."""
    return corpus.drop_exact_repeats(_train(spark, root))


def preview_job(spark: SparkSession, root: str, n: int = 5,
                columns=("conv_key", "conversation", "customer_sentiment")) -> DataFrame:
    """First n rows by key of chosen columns (a top-k, not a full sort)."""
    return _train(spark, root).select(*columns).orderBy("conv_key").limit(n)


def profile_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-null count per column of the training corpus."""
    return profile.profile_table(_train(spark, root))


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of both corpora."""
    return (profile.null_counts(_train(spark, root), TRAIN_TABLE)
            .unionByName(profile.null_counts(_test(spark, root), TEST_TABLE)))


def class_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, percent and rank of every raw label value."""
    return profile.class_distribution(_train(spark, root)).select(
        "customer_sentiment", "n", "pct", "rank")


def length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw length histogram per label value in 50 shared bins."""
    return profile.length_histogram(_train(spark, root))


def length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of raw length per valid class."""
    # The length is taken before de-duplication, so no text is shuffled.
    rows = corpus.labelled_rows(_train(spark, root)).select(
        "conv_key", "customer_sentiment", text_length("conversation").alias("chars"))
    return profile.length_quantiles(corpus.drop_exact_repeats(rows), length_col="chars")


def approx_distinct_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cleaned texts per issue area."""
    return profile.approx_distinct_texts(_train(spark, root))


def label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts that carry disagreeing valid labels under different keys."""
    return analysis.label_conflicts(corpus.labelled_rows(_train(spark, root)))


def split_leakage_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts shared by the training corpus and the test corpus."""
    test = corpus.validate_labels(_test(spark, root))
    return analysis.split_leakage(corpus.labelled_rows(_train(spark, root)), test)


def top_negative_customers_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k customers with most negative conversations."""
    return analysis.top_negative_customers(corpus.training_rows(_train(spark, root)), k)


def monthly_sentiment_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly negative and positive shares per issue area."""
    return analysis.monthly_sentiment_trend(corpus.training_rows(_train(spark, root)))


def sentiment_words(rows: DataFrame) -> DataFrame:
    """Per word and class, the conversations with the word and how typical it is of the class.

    ``lift`` is the class's share of the conversations with the word over its share of all. Each
    conversation sends a word once, and counts of a word in all classes come from one aggregate."""
    valid = corpus.drop_exact_repeats(rows.where(is_valid_label("customer_sentiment", CLASSES)))
    sizes = {r[0]: r[1] for r in valid.groupBy("customer_sentiment").count().collect()}
    words = valid.select("customer_sentiment", F.explode(F.array_distinct(F.split(
        normalize_text("conversation"), " "))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(*[
        F.count_if(F.col("customer_sentiment") == name).alias(name) for name in CLASSES])
    total, every = sum(sizes.values()), sum(F.col(name) for name in CLASSES)
    by_class = F.explode(F.array(*[F.struct(
        F.lit(name).alias("customer_sentiment"), F.col(name).alias("n_conversations"),
        (F.col(name) / every / (sizes.get(name, 0) / max(total, 1) or 1.0)).alias("lift"))
        for name in CLASSES]))
    return counts.select("word", by_class.alias("c")).select("word", "c.*").where(
        "n_conversations > 0")


def sentiment_words_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_words(_train(spark, root))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables, restating each job's result.

VALIDATE_LABELS_SQL = f"""
SELECT conv_key, customer_sentiment,
       CASE WHEN {q.VALID_LABEL} THEN {q.label_case()} END AS label,
       CASE WHEN {q.VALID_LABEL} THEN 'ok' ELSE 'quarantined' END AS status,
       CASE WHEN {q.VALID_LABEL} THEN NULL WHEN customer_sentiment IS NULL THEN 'null_label'
            ELSE 'unknown_label' END AS reason
FROM support_conversations"""

NORMALIZE_TEXT_SQL = f"""
SELECT 'support_conversations' AS source, conv_key, {q.normalized('conversation')} AS processed_text
FROM support_conversations
UNION ALL
SELECT 'holdout_conversations' AS source, conv_key, {q.normalized('conversation')} AS processed_text
FROM holdout_conversations"""

ENCODE_LABELS_SQL = f"""
SELECT conv_key, customer_sentiment, {q.label_case()} AS label, customer_sentiment AS label_name
FROM support_conversations WHERE {q.VALID_LABEL}"""

SELECT_REQUIRED_SQL = "SELECT conv_key, conversation, customer_sentiment FROM support_conversations"

TEXT_LENGTH_SQL = ("SELECT conv_key, CAST(length(conversation) AS INTEGER) AS text_length "
                   "FROM support_conversations")

FILTER_CLASS_SQL = ("SELECT conv_key, conversation, customer_sentiment FROM support_conversations "
                    "WHERE customer_sentiment = 'positive'")

DISTINCT_CLASSES_SQL = f"""
SELECT DISTINCT {q.label_case()} AS label, customer_sentiment AS label_name
FROM support_conversations WHERE {q.VALID_LABEL} ORDER BY label"""

DEDUPE_CORPUS_SQL = "SELECT DISTINCT * FROM support_conversations"

PREVIEW_SQL = ("SELECT conv_key, conversation, customer_sentiment FROM support_conversations "
               "ORDER BY conv_key LIMIT 5")

PROFILE_TABLE_SQL = """
WITH n AS (SELECT count(*) AS n_rows, count(conv_key) AS c0, count(customer_id) AS c1,
  count(issue_area) AS c2, count(issue_category) AS c3, count(product_category) AS c4,
  count(channel) AS c5, count(conversation) AS c6, count(customer_sentiment) AS c7,
  count(created_at) AS c8, count(ingested_at) AS c9 FROM support_conversations)
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, non_null, n_rows FROM (
  SELECT 'conv_key' AS column_name, 0 AS position, 'bigint' AS data_type, c0 AS non_null, n_rows FROM n
  UNION ALL SELECT 'customer_id', 1, 'bigint', c1, n_rows FROM n
  UNION ALL SELECT 'issue_area', 2, 'string', c2, n_rows FROM n
  UNION ALL SELECT 'issue_category', 3, 'string', c3, n_rows FROM n
  UNION ALL SELECT 'product_category', 4, 'string', c4, n_rows FROM n
  UNION ALL SELECT 'channel', 5, 'string', c5, n_rows FROM n
  UNION ALL SELECT 'conversation', 6, 'string', c6, n_rows FROM n
  UNION ALL SELECT 'customer_sentiment', 7, 'string', c7, n_rows FROM n
  UNION ALL SELECT 'created_at', 8, 'timestamp', c8, n_rows FROM n
  UNION ALL SELECT 'ingested_at', 9, 'timestamp', c9, n_rows FROM n)"""

_CORPUS_COLUMNS = ["conv_key", "customer_id", "issue_area", "issue_category", "product_category",
                   "channel", "conversation", "customer_sentiment", "created_at", "ingested_at"]

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS n_missing FROM {t}"
    for t in (TRAIN_TABLE, TEST_TABLE) for c in _CORPUS_COLUMNS)

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT customer_sentiment, count(*) AS n FROM support_conversations GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT customer_sentiment, n, CAST(n AS DOUBLE) * 100 / total AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, customer_sentiment) AS INTEGER) AS rank
FROM c, t WHERE customer_sentiment IS NOT NULL"""

LENGTH_HISTOGRAM_SQL = """
WITH r AS (SELECT customer_sentiment, CAST(length(conversation) AS BIGINT) AS x
           FROM support_conversations
           WHERE conversation IS NOT NULL AND customer_sentiment IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
b AS (SELECT customer_sentiment, lo, hi,
             CAST(CASE WHEN hi = lo THEN 25 ELSE least((x - lo) * 50 // (hi - lo), 49) END AS INTEGER) AS bin
      FROM r, s)
SELECT customer_sentiment, bin, lo + bin * (hi - lo) / 50.0 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 50.0 AS bin_hi, count(*) AS n
FROM b GROUP BY customer_sentiment, bin, lo, hi"""

LABEL_CONFLICTS_SQL = f"""
WITH {q.TRAIN_ROWS},
c AS (SELECT {q.normalized('conversation')} AS processed_text, label, conv_key FROM train)
SELECT processed_text, count(*) AS n_keys, count_if(label = 0) AS n_positive,
       count_if(label = 1) AS n_neutral, count_if(label = 2) AS n_negative,
       min(conv_key) AS min_conv_key
FROM c WHERE processed_text IS NOT NULL AND processed_text <> ''
GROUP BY processed_text HAVING count(DISTINCT label) >= 2"""

SPLIT_LEAKAGE_SQL = f"""
WITH {q.TRAIN_ROWS},
a AS (SELECT {q.normalized('conversation')} AS processed_text, label FROM train),
b AS (SELECT {q.normalized('conversation')} AS processed_text,
             CASE WHEN {q.VALID_LABEL} THEN {q.label_case()} END AS label
      FROM (SELECT DISTINCT * FROM holdout_conversations)),
ga AS (SELECT processed_text, count(*) AS n_train_rows FROM a
       WHERE processed_text IS NOT NULL AND processed_text <> '' GROUP BY 1),
gb AS (SELECT processed_text, count(*) AS n_test_rows FROM b
       WHERE processed_text IS NOT NULL AND processed_text <> '' GROUP BY 1),
labs AS (SELECT processed_text, count(DISTINCT label) AS n_labels
         FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY 1)
SELECT ga.processed_text, n_train_rows, n_test_rows, CAST(n_labels AS INTEGER) AS n_labels
FROM ga JOIN gb USING (processed_text) JOIN labs USING (processed_text)"""

TOP_NEGATIVE_CUSTOMERS_SQL = f"""
WITH {q.TRAIN_ROWS},
c AS (SELECT customer_id, count(*) AS n_conversations, count_if(label = 2) AS n_negative
      FROM train GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_negative DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n_conversations, n_negative, n_negative / n_conversations AS neg_share
FROM c ORDER BY n_negative DESC, customer_id LIMIT 20"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {q.TRAIN_ROWS},
m AS (SELECT date_trunc('month', DATE '1970-01-01'
             + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER)) AS month,
             issue_area, label FROM train)
SELECT CAST(month AS DATE) AS month, issue_area, count(*) AS n_rows,
       count_if(label = 2) / count(*) AS neg_share, count_if(label = 0) / count(*) AS pos_share
FROM m GROUP BY 1, 2"""

SENTIMENT_WORDS_SQL = f"""WITH {q.TRAIN_ROWS},
words AS (SELECT DISTINCT conv_key, customer_sentiment,
                 unnest(string_split({q.normalized('conversation')}, ' ')) AS word FROM train),
counts AS (SELECT word, customer_sentiment, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
sizes AS (SELECT customer_sentiment, count(*) AS size FROM train GROUP BY 1)
SELECT word, customer_sentiment, n AS n_conversations,
       (n / sum(n) OVER (PARTITION BY word)) / (size / (SELECT count(*) FROM train)) AS lift
FROM counts JOIN sizes USING (customer_sentiment)"""

ORACLE_SQL = {
    "sentiment_words": SENTIMENT_WORDS_SQL,
    "validate_labels": VALIDATE_LABELS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "select_required": SELECT_REQUIRED_SQL,
    "text_length": TEXT_LENGTH_SQL,
    "filter_class": FILTER_CLASS_SQL,
    "distinct_classes": DISTINCT_CLASSES_SQL,
    "dedupe_corpus": DEDUPE_CORPUS_SQL,
    "preview": PREVIEW_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "length_histogram": LENGTH_HISTOGRAM_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
    "split_leakage": SPLIT_LEAKAGE_SQL,
    "top_negative_customers": TOP_NEGATIVE_CUSTOMERS_SQL,
    "monthly_sentiment_trend": MONTHLY_SENTIMENT_TREND_SQL,
}
