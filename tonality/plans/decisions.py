"""Jobs that act on benchmark results: intervals of metrics, thresholds for the rare class, and
labels for conversations that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.labels import is_valid_label, label_name
from tonality.operators import corpus, decisions, evaluation as ev, vectors
from tonality.plans import sql_fragments as q
from tonality.plans.vectors import APPLY_HEAD_SQL, HEADS_CTES
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize


def metric_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """95% intervals of each model's accuracy and macro F1 on the test corpus."""
    return decisions.metric_intervals(ev.evaluation_rows(
        read_table(spark, root, "predictions"), read_table(spark, root, "holdout_conversations")))


def positive_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """Each model's best threshold for the positive class on the training corpus, and what it
    gains on the test corpus."""
    labelled = [read_table(spark, root, name).select(
        "conv_key", "customer_sentiment", F.lit(tuning).alias("tuning"))
        for name, tuning in (("support_conversations", True), ("holdout_conversations", False))]
    rows = ev.evaluation_rows(read_table(spark, root, "predictions"),
                              labelled[0].unionByName(labelled[1]), ["tuning"])
    rows = materialize(rows.select(
        *ev.GROUP, "tuning", decisions.class_probability("logits", 0).alias("p"),
        (F.col("label") == 0).alias("positive"), (F.col("prediction") == 0).alias("largest")),
        "positive-scores")
    return decisions.threshold_gain(rows.where("not tuning"),
                                    decisions.best_thresholds(rows.where("tuning"))).select(
        *ev.GROUP, "threshold", "tuning_f1", "n_test", "test_f1", "argmax_f1")


def fill_missing_labels(conversations: DataFrame, test: DataFrame, predictions: DataFrame,
                        catalog: DataFrame, head_params: DataFrame, vecs: DataFrame) -> DataFrame:
    """Every conversation with its label or, where that is not usable, with the prediction of the
    catalogued model that did best in the latest benchmark run.

    Returns conv_key, sentiment, source (label, model or none) and model_name. Only conversations
    without a usable label have their vectors read into the join and scored.
    """
    rows = corpus.drop_exact_repeats(conversations.select("conv_key", "customer_sentiment"))
    listed = {row.model_name for row in catalog.select("model_name").distinct().collect()}
    heads = {head.name: head for head in vectors.load_heads(head_params, catalog)
             if not head.problems and head.name in listed}
    scored = predictions.where(F.col("model_name").isin(list(heads)))
    best = decisions.best_model(ev.class_counts(ev.evaluation_rows(scored, test)))
    usable = is_valid_label("customer_sentiment")
    labelled = rows.where(usable).select(
        "conv_key", F.col("customer_sentiment").alias("sentiment"), F.lit("label").alias("source"),
        F.lit(None).cast("string").alias("model_name"))
    others = rows.where(~usable).select("conv_key")
    if best is None:
        guesses = others.select("conv_key", F.lit(None).cast("int").alias("prediction"))
    else:
        latest = vectors.latest_vectors(vecs.join(others, "conv_key", "left_semi"))
        guesses = others.join(vectors.apply_heads(latest, [heads[best]]), "conv_key", "left")
    found = F.col("prediction").isNotNull()
    return labelled.unionByName(guesses.select(
        "conv_key", label_name("prediction").alias("sentiment"),
        F.when(found, "model").otherwise("none").alias("source"),
        F.when(found, F.lit(best)).cast("string").alias("model_name")))


def fill_missing_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing_labels(*(read_table(spark, root, name) for name in (
        "support_conversations", "holdout_conversations", "predictions", "model_catalog",
        "head_params", "conversation_vectors")))


# --------------------------------------------------------------------------- reference SQL
POSITIVE_THRESHOLD_SQL = f"""
WITH {q.PREDICTIONS_ONCE},
labelled AS (
    SELECT DISTINCT conv_key, customer_sentiment = 'positive' AS positive, true AS tuning
    FROM support_conversations WHERE {q.VALID_LABEL}
    UNION ALL
    SELECT DISTINCT conv_key, customer_sentiment = 'positive', false
    FROM holdout_conversations WHERE {q.VALID_LABEL}),
scores AS (
    SELECT bench_run_id, model_name, tuning, positive, logits[1] = list_max(logits) AS largest,
           round(exp(logits[1] - list_max(logits)) / list_sum(list_transform(
               logits, lambda z: exp(z - list_max(logits)))), 9) AS p
    FROM preds JOIN labelled USING (conv_key) WHERE logits IS NOT NULL),
running AS (
    SELECT DISTINCT bench_run_id, model_name, p, count(*) OVER above AS called,
           count_if(positive) OVER above AS hits,
           count_if(positive) OVER (PARTITION BY bench_run_id, model_name) AS positives
    FROM scores WHERE tuning
    WINDOW above AS (PARTITION BY bench_run_id, model_name ORDER BY p DESC)),
best AS (
    SELECT DISTINCT ON (bench_run_id, model_name) bench_run_id, model_name,
           CASE WHEN positives > 0 THEN p END AS threshold,
           CASE WHEN positives > 0 THEN 2.0::DOUBLE * hits / (called + positives) END AS tuning_f1
    FROM running
    ORDER BY bench_run_id, model_name, 2.0::DOUBLE * hits / (called + positives) DESC, p DESC),
test AS (
    SELECT b.*, count(s.p) AS n_test, count_if(s.positive) AS positives,
           count_if(s.p >= threshold) AS called, count_if(s.p >= threshold AND s.positive) AS hits,
           count_if(s.largest) AS called_largest,
           count_if(s.largest AND s.positive) AS hits_largest
    FROM best b LEFT JOIN (SELECT * FROM scores WHERE NOT tuning) s USING (bench_run_id, model_name)
    GROUP BY ALL)
SELECT bench_run_id, model_name, threshold, tuning_f1, n_test,
       CASE WHEN threshold IS NOT NULL THEN {q.ratio('2 * hits', 'called + positives')} END AS test_f1,
       {q.ratio('2 * hits_largest', 'called_largest + positives')} AS argmax_f1
FROM test"""

FILL_MISSING_LABELS_SQL = f"""
WITH {q.eval_rows()}, {q.class_counts()}, {HEADS_CTES},
best AS (
    SELECT model_name FROM counts
    WHERE model_name IN (SELECT model_name FROM heads)
      AND model_name IN (SELECT model_name FROM model_catalog)
    ORDER BY bench_run_id DESC, round({q.macro(q.f1)}, 9) DESC, model_name LIMIT 1),
guesses AS (
    SELECT conv_key, model_name, prediction FROM ({APPLY_HEAD_SQL})
    WHERE model_name IN (SELECT model_name FROM best)),
conversations AS (
    SELECT DISTINCT conv_key, CASE WHEN {q.VALID_LABEL} THEN customer_sentiment END AS label
    FROM support_conversations)
SELECT conv_key, coalesce(label, ['positive', 'neutral', 'negative'][prediction + 1]) AS sentiment,
       CASE WHEN label IS NOT NULL THEN 'label' WHEN prediction IS NOT NULL THEN 'model'
            ELSE 'none' END AS source,
       CASE WHEN label IS NULL THEN model_name END AS model_name
FROM conversations LEFT JOIN guesses USING (conv_key)"""

ORACLE_SQL = {
    "positive_threshold": POSITIVE_THRESHOLD_SQL,
    "fill_missing_labels": FILL_MISSING_LABELS_SQL,
}
