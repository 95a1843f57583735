"""Benchmark evaluation jobs: metrics of stored predictions on the test corpus, speed from
batch timings, model comparison, agreement, segment breakdowns and per-row losses. Every job
takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.labels import CLASSES, label_name
from tonality.operators import corpus, evaluation as ev, losses, sampling
from tonality.operators.ranking import bucketed_rank, key_bounds, key_range_bucket, range_bucket
from tonality.plans import sql_fragments as q
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize

GROUP = ["bench_run_id", "model_name"]


def _rows(spark, root, extra_cols=()):
    return ev.evaluation_rows(read_table(spark, root, "predictions"),
                              read_table(spark, root, "holdout_conversations"), extra_cols)


def _counts(spark, root):
    return ev.class_counts(_rows(spark, root), GROUP)


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted class per run and model, all nine cells."""
    return ev.confusion_matrix(_rows(spark, root), GROUP)


def confidence_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run, model and confidence bin: rows, mean confidence, accuracy and their gap."""
    return ev.confidence_calibration(_rows(spark, root), GROUP)


def accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.accuracy(_counts(spark, root), GROUP)


def per_class_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.per_class_metrics(_counts(spark, root), GROUP)


def f1_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.f1_averages(_counts(spark, root), GROUP)


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(_counts(spark, root), GROUP)


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.compare_models(_counts(spark, root), read_table(spark, root, "model_catalog"), GROUP)


def throughput_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.throughput(read_table(spark, root, "batch_timings"), GROUP)


def evaluate_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 per run, model, issue area and channel."""
    group = GROUP + ["issue_area", "channel"]
    counts = ev.class_counts(_rows(spark, root, ["issue_area", "channel"]), group)
    return counts.select(*group, "n_rows", ev.accuracy_col().alias("accuracy"),
                         ev.f1_macro().alias("f1_macro"))


def dedupe_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.unique_predictions(read_table(spark, root, "predictions"))


def predict_label_job(spark: SparkSession, root: str) -> DataFrame:
    p = ev.with_prediction(ev.unique_predictions(read_table(spark, root, "predictions")))
    return p.select("pred_id", "model_name", "conv_key", "prediction",
                    label_name("prediction").alias("prediction_name"))


def model_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of every model pair per run. The model list is the distinct scoring models,
    a short list (one entry per model, not per row)."""
    preds = read_table(spark, root, "predictions")
    models = [r[0] for r in preds.select("model_name").distinct().collect()]
    return ev.model_agreement(preds, models)


def sentiment_by_segment(predictions: DataFrame, corpora: list[DataFrame],
                         model_name: str, bench_run_id: int | None = None) -> DataFrame:
    """Predicted against labelled sentiment mix per (issue area, product family) for one
    model's run (default: its largest run id)."""
    preds = predictions.where(F.col("model_name") == model_name)
    if bench_run_id is None:
        bench_run_id = preds.agg(F.max("bench_run_id")).first()[0]
    preds = ev.with_prediction(ev.unique_predictions(
        preds.where(F.col("bench_run_id") == F.lit(bench_run_id)))
        .where(F.col("logits").isNotNull()))
    attrs = None
    for df in corpora:
        part = df.select("conv_key", "issue_area", "product_category", "customer_sentiment")
        attrs = part if attrs is None else attrs.unionByName(part)
    attrs = corpus.drop_exact_repeats(attrs)
    rows = preds.select("conv_key", "prediction").join(attrs, "conv_key")
    return (rows.groupBy("issue_area", "product_category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("prediction") == 2).alias("n_pred_negative"),
                 F.count_if(F.col("prediction") == 0).alias("n_pred_positive"),
                 F.count_if(F.col("customer_sentiment") == "negative").alias("n_labelled_negative"))
            .withColumn("neg_share_pred", F.col("n_pred_negative") / F.col("n_rows")))


def sentiment_by_segment_job(spark: SparkSession, root: str, model_name: str = "gpt2_head_v1",
                             bench_run_id: int | None = None) -> DataFrame:
    return sentiment_by_segment(
        read_table(spark, root, "predictions"),
        [read_table(spark, root, "holdout_conversations"),
         read_table(spark, root, "support_conversations")], model_name, bench_run_id)


# --------------------------------------------------------------------------- losses
def training_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights of the oversampled training corpus (positive boosted)."""
    train = corpus.training_rows(read_table(spark, root, "support_conversations"))
    return sampling.class_weights(sampling.oversample(train.select("conv_key", "label")))


def _labelled(spark, root):
    labels = losses.conversation_labels(read_table(spark, root, "support_conversations"),
                                        read_table(spark, root, "holdout_conversations"))
    return losses.labelled_predictions(read_table(spark, root, "predictions"), labels)


def log_softmax_job(spark: SparkSession, root: str) -> DataFrame:
    return losses.log_probs(read_table(spark, root, "predictions"))


def smooth_labels_job(spark: SparkSession, root: str, smoothing: float = 0.1) -> DataFrame:
    return losses.smoothed(_labelled(spark, root), len(CLASSES), smoothing)


def cross_entropy_job(spark: SparkSession, root: str) -> DataFrame:
    return losses.cross_entropies(_labelled(spark, root), training_class_weights(spark, root))


def focal_loss_job(spark: SparkSession, root: str) -> DataFrame:
    return losses.focal_losses(_labelled(spark, root), training_class_weights(spark, root))


def epoch_loss_job(spark: SparkSession, root: str) -> DataFrame:
    return losses.epoch_loss(_labelled(spark, root), training_class_weights(spark, root))


def confident_errors(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Wrongly predicted test conversations per run and model, the most confident first.

    Errors are ranked on their ids and confidence alone, in ranges of the confidence and, where many
    share one, of the id; the texts join afterwards."""
    wrong = ev.evaluation_rows(predictions, test).where(F.col("prediction") != F.col("label"))
    top = F.array_max("logits")
    confidence = 1 / F.aggregate("logits", F.lit(0.0), lambda total, z: total + F.exp(z - top))
    errors = wrong.select(*GROUP, "pred_id", "conv_key", "prediction",
                          confidence.alias("confidence"), F.struct(*GROUP).alias("group"))
    errors = materialize(errors.withColumn("level", F.round("confidence", 9)), "errors")
    bounds = key_bounds(errors, "level")
    bucket = F.struct(-range_bucket("level", bounds), F.when(
        F.col("level").isin(bounds), key_range_bucket(errors, "pred_id") + 1).otherwise(0))
    ranked = bucketed_rank(errors, ["group"], [F.col("level").desc(), "pred_id"], bucket,
                           "error_rank").withColumn("error_rank", (F.col("error_rank") + 1).cast("long"))
    texts = corpus.drop_exact_repeats(test).select("conv_key", "customer_sentiment", "issue_area",
                                                   "conversation")
    return ranked.join(texts, "conv_key").select(
        *GROUP, "error_rank", "pred_id", "conv_key", "customer_sentiment",
        label_name("prediction", CLASSES).alias("predicted_sentiment"), "confidence", "issue_area",
        "conversation")


def confident_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return confident_errors(read_table(spark, root, "predictions"),
                            read_table(spark, root, "holdout_conversations"))


def accuracy_by_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 per run, model, corpus and band of conversation length. A band starts
    at a power of two; empty and missing texts have their own."""
    length = F.char_length("conversation")
    band = F.when(length == 0, F.lit(0)).otherwise(
        F.expr("shiftleft(1, length(bin(length(conversation))) - 1)")).cast("int")
    group = GROUP + ["corpus", "min_length"]
    parts = []
    for name, table in (("test", "holdout_conversations"), ("training", "support_conversations")):
        rows = read_table(spark, root, table).withColumns(
            {"min_length": band, "corpus": F.lit(name)})
        parts.append(ev.test_labels(rows, ["corpus", "min_length"]))
    preds = ev.with_prediction(ev.unique_predictions(read_table(spark, root, "predictions"))
                               .where("logits is not null")).select(*GROUP, "conv_key", "prediction")
    counts = ev.class_counts(preds.join(parts[0].unionByName(parts[1]), "conv_key"), group)
    return counts.select(*group, "n_rows", ev.accuracy_col().alias("accuracy"),
                         ev.f1_macro().alias("f1_macro"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements restating the metric definitions from per-class counts.
COUNTS_CTES = f"WITH {q.eval_rows()}, {q.class_counts()}"
_G = "bench_run_id, model_name"

CONFUSION_MATRIX_SQL = f"""
WITH {q.eval_rows()},
grid AS (SELECT DISTINCT bench_run_id, model_name, CAST(l AS INTEGER) AS label,
                CAST(p AS INTEGER) AS prediction FROM rows, range(3) a(l), range(3) b(p))
SELECT g.bench_run_id, g.model_name, g.label, g.prediction, count(r.pred_id) AS n
FROM grid g LEFT JOIN rows r ON r.bench_run_id = g.bench_run_id AND r.model_name = g.model_name
     AND r.label = g.label AND r.prediction = g.prediction
GROUP BY ALL"""

ACCURACY_SQL = f"{COUNTS_CTES} SELECT {_G}, n_rows, n_correct, {q.accuracy()} AS accuracy FROM counts"

PER_CLASS_METRICS_SQL = COUNTS_CTES + " " + " UNION ALL ".join(
    f"SELECT {_G}, {c} AS label, '{name}' AS class_name, {q.precision(c)} AS precision, "
    f"{q.recall(c)} AS recall, {q.f1(c)} AS f1, s{c} AS support FROM counts"
    for c, name in enumerate(CLASSES))

F1_AVERAGES_SQL = (f"{COUNTS_CTES} SELECT {_G}, {q.weighted(q.f1)} AS f1_weighted, "
                   f"{q.macro(q.f1)} AS f1_macro FROM counts")

CLASSIFICATION_REPORT_SQL = COUNTS_CTES + " " + " UNION ALL ".join(
    [f"SELECT {_G}, '{name}' AS row_name, {q.precision(c)} AS precision, {q.recall(c)} AS recall, "
     f"{q.f1(c)} AS f1, s{c} AS support FROM counts" for c, name in enumerate(CLASSES)]
    + [f"SELECT {_G}, 'accuracy', NULL, NULL, {q.accuracy()}, n_rows FROM counts",
       f"SELECT {_G}, 'macro avg', {q.macro(q.precision)}, {q.macro(q.recall)}, "
       f"{q.macro(q.f1)}, n_rows FROM counts",
       f"SELECT {_G}, 'weighted avg', {q.weighted(q.precision)}, {q.weighted(q.recall)}, "
       f"{q.weighted(q.f1)}, n_rows FROM counts"])

COMPARE_MODELS_SQL = f"""{COUNTS_CTES}
SELECT c.bench_run_id, c.model_name, coalesce(m.display_name, c.model_name) AS display_name,
       {q.accuracy()} AS accuracy, {q.weighted(q.f1)} AS f1_weighted, {q.macro(q.f1)} AS f1_macro,
       {q.f1(0)} AS positive_f1
FROM counts c LEFT JOIN model_catalog m USING (model_name)"""

THROUGHPUT_SQL = """
SELECT bench_run_id, model_name, count(*) AS n_batches, CAST(sum(n_rows) AS BIGINT) AS n_samples,
       sum(seconds) AS total_seconds, 1000 * avg(seconds) AS time_per_batch_ms,
       1000 * sum(seconds) / sum(n_rows) AS time_per_sample_ms,
       sum(n_rows) / sum(seconds) AS samples_per_second
FROM batch_timings WHERE NOT is_warmup GROUP BY 1, 2"""

EVALUATE_BY_SEGMENT_SQL = (
    f"WITH {q.eval_rows('issue_area, channel')}, "
    f"{q.class_counts('bench_run_id, model_name, issue_area, channel')} "
    f"SELECT bench_run_id, model_name, issue_area, channel, n_rows, {q.accuracy()} AS accuracy, "
    f"{q.macro(q.f1)} AS f1_macro FROM counts")

DEDUPE_PREDICTIONS_SQL = f"WITH {q.PREDICTIONS_ONCE} SELECT * FROM preds"

PREDICT_LABEL_SQL = f"""WITH {q.PREDICTIONS_ONCE}
SELECT pred_id, model_name, conv_key, {q.argmax()} AS prediction,
       ['positive', 'neutral', 'negative'][{q.argmax()} + 1] AS prediction_name FROM preds"""

MODEL_AGREEMENT_SQL = f"""WITH {q.PREDICTIONS_ONCE},
latest AS (SELECT bench_run_id, model_name, conv_key, arg_max({q.argmax()}, pred_id) AS prediction
           FROM preds WHERE logits IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.bench_run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_common,
       count_if(a.prediction = b.prediction) AS n_agree,
       count_if(a.prediction = b.prediction) / count(*) AS agreement
FROM latest a JOIN latest b ON a.bench_run_id = b.bench_run_id AND a.conv_key = b.conv_key
     AND a.model_name < b.model_name
GROUP BY 1, 2, 3"""

SENTIMENT_BY_SEGMENT_SQL = f"""WITH {q.PREDICTIONS_ONCE},
run AS (SELECT max(bench_run_id) AS r FROM predictions WHERE model_name = 'gpt2_head_v1'),
p AS (SELECT conv_key, {q.argmax()} AS prediction FROM preds, run
      WHERE model_name = 'gpt2_head_v1' AND bench_run_id = r AND logits IS NOT NULL),
c AS (SELECT DISTINCT conv_key, issue_area, product_category, customer_sentiment FROM (
        SELECT conv_key, issue_area, product_category, customer_sentiment FROM holdout_conversations
        UNION ALL
        SELECT conv_key, issue_area, product_category, customer_sentiment FROM support_conversations))
SELECT issue_area, product_category, count(*) AS n_rows,
       count_if(prediction = 2) AS n_pred_negative, count_if(prediction = 0) AS n_pred_positive,
       count_if(customer_sentiment = 'negative') AS n_labelled_negative,
       count_if(prediction = 2) / count(*) AS neg_share_pred
FROM p JOIN c USING (conv_key) GROUP BY 1, 2"""

_LOSS_CTES = f"""{q.PREDICTIONS_ONCE},
{q.TRAIN_ROWS},
o AS (SELECT label, CASE WHEN label = 0 THEN 4 ELSE 1 END AS copies FROM train),
w AS (SELECT label, CAST(sum(sum(copies)) OVER () AS DOUBLE)
             / (count(*) OVER () * sum(copies)) * CASE WHEN label = 0 THEN 1.5 ELSE 1.0 END AS w
      FROM o GROUP BY label),
labels AS (SELECT DISTINCT conv_key, {q.label_case()} AS label FROM (
             SELECT conv_key, customer_sentiment FROM support_conversations
             UNION ALL SELECT conv_key, customer_sentiment FROM holdout_conversations)
           WHERE {q.VALID_LABEL}),
lp AS (SELECT p.pred_id, p.bench_run_id, p.model_name, p.batch_no, l.label, w.w,
              list_transform(p.logits, lambda x: x - list_max(p.logits)
                 - ln(list_sum(list_transform(p.logits, lambda y: exp(y - list_max(p.logits)))))) AS lp
       FROM preds p JOIN labels l USING (conv_key) JOIN w USING (label)
       WHERE p.logits IS NOT NULL),
ce AS (SELECT *, -lp[label + 1] AS ce0,
              -(0.9 * lp[label + 1] + (0.1 / 3) * list_sum(lp)) AS ce1 FROM lp)"""

LOG_SOFTMAX_SQL = f"""WITH {q.PREDICTIONS_ONCE}
SELECT pred_id, CASE WHEN logits IS NOT NULL THEN list_transform(logits, lambda x: x - list_max(logits)
         - ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))) END AS log_probs
FROM preds"""

SMOOTH_LABELS_SQL = f"""WITH {_LOSS_CTES}
SELECT pred_id, label, list_transform([0, 1, 2], lambda i: CASE WHEN i = label THEN 0.9 + 0.1 / 3
                                                      ELSE 0.1 / 3 END) AS target FROM ce"""

CROSS_ENTROPY_SQL = (f"WITH {_LOSS_CTES} SELECT pred_id, label, ce0 AS ce_plain, ce1 AS ce_smooth, "
                     "w * ce0 AS ce_weighted FROM ce")

FOCAL_LOSS_SQL = f"""WITH {_LOSS_CTES}
SELECT pred_id, label, w * pow(1 - exp(-ce1), 2) * ce1 AS outer_s01,
       w * pow(1 - exp(-ce0), 2) * ce0 AS outer_s0, pow(1 - exp(-ce1), 2) * ce1 AS none_s01,
       pow(1 - exp(-w * ce0), 2) * w * ce0 AS inner_s0
FROM ce"""

EPOCH_LOSS_SQL = f"""WITH {_LOSS_CTES},
r AS (SELECT bench_run_id, model_name, batch_no, w * pow(1 - exp(-ce0), 2) * ce0 AS loss FROM ce),
b AS (SELECT bench_run_id, model_name, batch_no, avg(loss) AS m, sum(loss) AS s, count(*) AS n
      FROM r GROUP BY 1, 2, 3)
SELECT bench_run_id, model_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_batches,
       avg(m) AS loss_batch_mean, sum(s) / sum(n) AS loss_row_mean, sum(s) AS loss_sum
FROM b GROUP BY 1, 2"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH {q.eval_rows()},
scored AS (SELECT {_G}, label, prediction,
                  1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS conf
           FROM rows),
per AS (SELECT {_G}, CAST(least(floor(conf * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows,
               avg(conf) AS mean_confidence,
               avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM scored GROUP BY ALL)
SELECT *, abs(mean_confidence - accuracy) AS gap FROM per"""

CONFIDENT_ERRORS_SQL = f"""WITH {q.eval_rows()},
wrong AS (SELECT *, 1 / list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))
            AS confidence FROM rows WHERE prediction <> label)
SELECT bench_run_id, model_name, row_number() OVER (PARTITION BY bench_run_id, model_name
         ORDER BY round(confidence, 9) DESC, pred_id) AS error_rank, pred_id, w.conv_key,
       customer_sentiment, ['positive', 'neutral', 'negative'][prediction + 1]
         AS predicted_sentiment, confidence, issue_area, conversation
FROM wrong w JOIN (SELECT DISTINCT * FROM holdout_conversations) h USING (conv_key)"""

ACCURACY_BY_LENGTH_SQL = f"""WITH {q.PREDICTIONS_ONCE},
texts AS (SELECT DISTINCT 'test' AS corpus, * FROM holdout_conversations
          UNION ALL SELECT DISTINCT 'training', * FROM support_conversations),
rows AS (SELECT p.bench_run_id, p.model_name, corpus, {q.label_case()} AS label,
                {q.argmax('p.logits')} AS prediction,
                CAST(CASE WHEN length(conversation) = 0 THEN 0 WHEN conversation IS NOT NULL
                     THEN 1 << (length(bin(length(conversation))) - 1) END AS INTEGER) AS min_length
         FROM preds p JOIN texts USING (conv_key)
         WHERE p.logits IS NOT NULL AND {q.VALID_LABEL}),
{q.class_counts('bench_run_id, model_name, corpus, min_length')}
SELECT bench_run_id, model_name, corpus, min_length, n_rows, {q.accuracy()} AS accuracy,
       {q.macro(q.f1)} AS f1_macro FROM counts"""

ORACLE_SQL = {
    "confident_errors": CONFIDENT_ERRORS_SQL,
    "accuracy_by_length": ACCURACY_BY_LENGTH_SQL,
    "confidence_calibration": CONFIDENCE_CALIBRATION_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "accuracy": ACCURACY_SQL,
    "per_class_metrics": PER_CLASS_METRICS_SQL,
    "f1_averages": F1_AVERAGES_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "compare_models": COMPARE_MODELS_SQL,
    "throughput": THROUGHPUT_SQL,
    "evaluate_by_segment": EVALUATE_BY_SEGMENT_SQL,
    "dedupe_predictions": DEDUPE_PREDICTIONS_SQL,
    "predict_label": PREDICT_LABEL_SQL,
    "model_agreement": MODEL_AGREEMENT_SQL,
    "sentiment_by_segment": SENTIMENT_BY_SEGMENT_SQL,
    "log_softmax": LOG_SOFTMAX_SQL,
    "smooth_labels": SMOOTH_LABELS_SQL,
    "cross_entropy": CROSS_ENTROPY_SQL,
    "focal_loss": FOCAL_LOSS_SQL,
    "epoch_loss": EPOCH_LOSS_SQL,
}
