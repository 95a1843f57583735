"""Changes over time: how the wording of conversations drifts, and how soon customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions.labels import CLASSES, is_valid_label
from tonality.functions.text import normalize_text
from tonality.operators import corpus
from tonality.operators.analysis import utc_date
from tonality.plans import sql_fragments as q
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize


def text_drift(rows: DataFrame) -> DataFrame:
    """Per month, how far the words of its conversations differ from those of all earlier months: the
    share of words that are new, and the Jensen-Shannon divergence to base 2.

    Words are counted per month first, so only a word's few monthly counts meet in one place. Earlier
    words that a month lacks add half of their share to the divergence and need no rows. Both
    measures are null if the month, or all earlier ones, have no words."""
    month = F.trunc(utc_date("created_at"), "month").alias("month")
    texts = corpus.drop_exact_repeats(rows.select("conv_key", "created_at", "conversation"))
    months = texts.groupBy(month).agg(F.count("*").alias("n_conversations"))
    counts = materialize(texts.select(month, F.explode(F.split(
        normalize_text("conversation"), " ")).alias("word")).where("word != ''")
        .groupBy("month", "word").agg(F.count("*").alias("n")), "monthly-words")
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.join(counts.groupBy("month").agg(F.sum("n").alias("n_words")), "month", "left")
    months = months.withColumn("n_words", F.coalesce("n_words", F.lit(0))).withColumn(
        "n_earlier", F.coalesce(F.sum("n_words").over(before), F.lit(0)))

    earlier = F.sum("n").over(Window.partitionBy("word").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1))
    words = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(
        F.broadcast(months.select("month", "n_words", "n_earlier").where("n_earlier > 0")), "month")
    p, old = F.col("n") / F.col("n_words"), F.col("earlier") / F.col("n_earlier")
    middle = (p + old) / 2
    gain = p * F.log2(p / middle) + F.when(old > 0, old * F.log2(old / middle)).otherwise(0.0)
    drift = words.groupBy("month").agg(
        (F.sum(F.when(F.col("earlier") == 0, F.col("n")).otherwise(0)) / F.first("n_words"))
        .alias("new_word_share"),
        F.round((F.sum(gain) + 1 - F.sum(old)) / 2, 9).alias("divergence"))
    return months.join(drift, "month", "left").select(
        "month", "n_conversations", "n_words", "new_word_share", "divergence")


def text_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return text_drift(read_table(spark, root, "support_conversations"))


def repeat_contacts(rows: DataFrame) -> DataFrame:
    """Per issue area and sentiment, how many conversations are followed by another one of the same
    customer, after how many days on average, and how often that one is negative.

    A conversation's successor is looked up within the customer's day, and for the last one of a day
    in the customer's next day, so a customer with very many conversations is spread over days."""
    place = F.struct("created_at", "conv_key", F.coalesce(
        F.col("customer_sentiment") == "negative", F.lit(False)).alias("negative"))
    rows = materialize(corpus.drop_exact_repeats(rows.select(
        "conv_key", "customer_id", "issue_area", "customer_sentiment", "created_at")).select(
        "*", utc_date("created_at").alias("day"), place.alias("place")), "contacts")
    days = rows.groupBy("customer_id", "day").agg(F.min("place").alias("first")).select(
        "customer_id", "day", F.lead("first").over(
            Window.partitionBy("customer_id").orderBy("day")).alias("later"))
    following = F.lead("place").over(Window.partitionBy("customer_id", "day").orderBy("place"))
    found = rows.withColumn("next", following).join(days, ["customer_id", "day"]).withColumn(
        "next", F.coalesce("next", "later")).where(is_valid_label("customer_sentiment", CLASSES))
    gap = F.unix_micros("next.created_at") - F.unix_micros("created_at")
    return found.groupBy("issue_area", "customer_sentiment").agg(
        F.count("*").alias("n_conversations"), F.count("next").alias("n_returned"),
        (F.avg(gap) / 86_400_000_000).alias("mean_days"),
        F.avg(F.col("next.negative").cast("int")).alias("next_negative_share"))


def repeat_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_contacts(read_table(spark, root, "support_conversations"))


# --------------------------------------------------------------------------- reference SQL
TEXT_DRIFT_SQL = f"""
WITH c AS (SELECT DISTINCT ON (conv_key) CAST(date_trunc('month', created_at) AS DATE) AS month,
                  {q.normalized('conversation')} AS words FROM support_conversations),
w AS (SELECT month, word, count(*) AS n
      FROM (SELECT month, unnest(string_split(words, ' ')) AS word FROM c) WHERE word <> '' GROUP BY 1, 2),
m AS (SELECT month, count(*) AS n_conversations FROM c GROUP BY 1),
t AS (SELECT m.*, CAST(coalesce((SELECT sum(n) FROM w WHERE w.month = m.month), 0) AS BIGINT) AS n_words,
             coalesce((SELECT sum(n) FROM w WHERE w.month < m.month), 0) AS n_earlier FROM m),
s AS (SELECT t.month, v.word, coalesce(sum(n) FILTER (w.month = t.month), 0) AS now,
             coalesce(sum(n) FILTER (w.month < t.month), 0) AS earlier, any_value(n_words) AS n_words,
             any_value(n_earlier) AS n_earlier
      FROM t JOIN w ON w.month <= t.month JOIN (SELECT DISTINCT word FROM w) v ON v.word = w.word
      WHERE n_words > 0 AND n_earlier > 0 GROUP BY 1, 2),
d AS (SELECT month, sum(now) FILTER (earlier = 0) / any_value(n_words) AS new_word_share,
             round(sum(coalesce(p * log2(2 * nullif(p, 0) / (p + o)), 0)
                       + coalesce(o * log2(2 * nullif(o, 0) / (p + o)), 0)) / 2, 9) AS divergence
      FROM (SELECT *, now / n_words AS p, earlier / n_earlier AS o FROM s) GROUP BY 1)
SELECT t.month, n_conversations, n_words,
       CASE WHEN d.month IS NOT NULL THEN coalesce(new_word_share, 0) END AS new_word_share, divergence
FROM t LEFT JOIN d USING (month)"""

REPEAT_CONTACTS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (conv_key) * FROM support_conversations),
n AS (SELECT *, lead(created_at) OVER w AS next_at, lead(customer_sentiment) OVER w AS next_label
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, conv_key))
SELECT issue_area, customer_sentiment, count(*) AS n_conversations, count(next_at) AS n_returned,
       avg(epoch_us(next_at) - epoch_us(created_at)) / 86400000000 AS mean_days,
       avg(CASE WHEN next_label = 'negative' THEN 1.0 ELSE 0.0 END) FILTER (next_at IS NOT NULL)
         AS next_negative_share
FROM n WHERE {q.VALID_LABEL} GROUP BY 1, 2"""

ORACLE_SQL = {"text_drift": TEXT_DRIFT_SQL, "repeat_contacts": REPEAT_CONTACTS_SQL}
