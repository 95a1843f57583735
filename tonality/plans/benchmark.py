"""Benchmark jobs: score the test corpus with every stored head, and evaluate every model's
scores into one comparison table with side tables of matrices and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.arrays import floor_div
from tonality.functions.labels import CLASSES
from tonality.operators import corpus, evaluation as ev, scoring, vectors
from tonality.operators.ranking import key_order_rank
from tonality.plans import sql_fragments as q
from tonality.plans.evaluation import COUNTS_CTES
from tonality.plans.vectors import HEADS_CTES, LATEST_CTE
from tonality.sources.run_log import append_metrics, read_run_log
from tonality.sources.tables import read_table
from tonality.sources.workspace import new_folder

log = logging.getLogger(__name__)
GROUP = ["bench_run_id", "model_name"]


def score_models(spark: SparkSession, test: DataFrame, vecs: DataFrame, head_params: DataFrame,
                 catalog: DataFrame, out: str, run_id: int = 0,
                 batch_size: int = 16) -> DataFrame:
    """Scores the newest vector of every distinct test conversation with each complete head.

    Models of the catalogue whose heads are missing or incomplete, and heads that the catalogue
    does not list, are reported (``out/skipped_models`` and the log) and
    skipped. Batches are consecutive runs of ``batch_size`` keys in key order. Writes
    ``out/predictions`` and ``out/batch_timings`` (one row per model and batch, with its real
    row count) and returns the predictions."""
    heads = vectors.load_heads(head_params, catalog)
    listed = {row.model_name for row in catalog.select("model_name").distinct().collect()}
    for head in heads:
        if head.name not in listed:
            head.problems.append("not in the catalogue")
    bad = [(h.name, "; ".join(h.problems)) for h in heads if h.problems]
    bad += [(name, "no stored head") for name in sorted(listed - {h.name for h in heads})]
    for name, why in bad:
        log.warning("skipping model %s: %s", name, why)
    spark.createDataFrame(bad, "model_name string, problem string").write.mode(
        "overwrite").parquet(f"{out}/skipped_models")
    good = [h for h in heads if not h.problems]
    keys = corpus.drop_exact_repeats(test.select("conv_key"))
    rows = keys.join(vectors.latest_vectors(vecs).select("conv_key", "vec"), "conv_key")
    ranked = key_order_rank(rows, ["conv_key"])
    batched = ranked.select("conv_key", "vec",
                            floor_div("rank", batch_size).cast("int").alias("batch_no"))
    scores = scoring.score_vector_batches(spark, batched, good)
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    scoring.batch_timings(stored, run_id).write.mode("overwrite").parquet(f"{out}/batch_timings")
    preds = stored.select("model_name", "conv_key", "batch_no", "logits", "prediction")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def score_models_job(spark: SparkSession, root: str) -> DataFrame:
    return score_models(spark, read_table(spark, root, "holdout_conversations"),
                        read_table(spark, root, "conversation_vectors"),
                        read_table(spark, root, "head_params"),
                        read_table(spark, root, "model_catalog"), new_folder(spark, "scores"))


def evaluate_models(spark: SparkSession, predictions: DataFrame, test: DataFrame,
                    timings: DataFrame, catalog: DataFrame, out: str,
                    run_log: str | None = None) -> DataFrame:
    """The whole evaluation: one aggregate of per-class and per-cell counts per (run, model),
    written to ``out/counts``; from it ``out/confusion_matrix`` and
    ``out/classification_report`` side tables and the comparison table ``out/comparison``
    with throughput joined in. Groups that scored rows or have timings but no evaluation rows
    are written to ``out/missing_models``, as are catalogued models without any in any run, with
    a null run. With ``run_log``, all benchmark metrics are appended
    to the run log (run_id = bench_run_id, metric = model/metric)."""
    rows = ev.evaluation_rows(predictions, test)
    ev.class_counts(rows, GROUP, cells=True).write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    ev.confusion_from_counts(counts, GROUP).write.mode("overwrite").parquet(
        f"{out}/confusion_matrix")
    ev.classification_report(counts, GROUP).write.mode("overwrite").parquet(
        f"{out}/classification_report")
    speed = ev.throughput(timings, GROUP).select(
        *GROUP, "time_per_batch_ms", "time_per_sample_ms", "samples_per_second")
    comparison = (ev.compare_models(counts, catalog, GROUP)
                  .join(counts.select(*GROUP, "n_rows"), GROUP)
                  .join(speed, GROUP, "left")
                  .select(*GROUP, "display_name", "n_rows", "accuracy", "f1_weighted",
                          "f1_macro", "positive_f1", "time_per_batch_ms", "time_per_sample_ms",
                          "samples_per_second"))
    comparison.write.mode("overwrite").parquet(f"{out}/comparison")
    seen = (predictions.select(*GROUP).unionByName(timings.select(*GROUP)).distinct())
    silent = seen.join(counts.select(*GROUP), GROUP, "left_anti").unionByName(
        catalog.join(counts, "model_name", "left_anti").select(
            F.lit(None).cast("bigint").alias("bench_run_id"), "model_name").distinct())
    silent.write.mode("overwrite").parquet(
        f"{out}/missing_models")
    result = spark.read.parquet(f"{out}/comparison")
    if run_log is not None:
        append_metrics(spark, run_log_entries(benchmark_metrics(counts, timings)), run_log)
    return result


def benchmark_metrics(counts: DataFrame, timings: DataFrame) -> DataFrame:
    """Every metric of each run and model as (bench_run_id, model_name, metric, value): accuracy,
    F1 averages, precision, recall and F1 of each class, and speed where batches were timed."""
    wide = ev.accuracy(counts, GROUP).join(ev.f1_averages(counts, GROUP), GROUP).join(
        ev.throughput(timings, GROUP), GROUP, "left")
    names = ["accuracy", "f1_weighted", "f1_macro", "time_per_batch_ms", "time_per_sample_ms",
             "samples_per_second"]
    overall = wide.select(*GROUP, F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in names]))
        .alias("m"))
    by_class = ev.per_class_metrics(counts, GROUP).select(*GROUP, F.explode(F.array(*[
        F.struct(F.concat_ws("_", "class_name", F.lit(name)).alias("metric"),
                 F.col(name).alias("value")) for name in ("precision", "recall", "f1")])).alias("m"))
    return overall.unionByName(by_class).select(*GROUP, "m.metric", "m.value").where(
        "value is not null")


def run_log_entries(metrics: DataFrame) -> DataFrame:
    """Benchmark metrics as run-log deliveries: run_id = bench_run_id, metric = model/metric."""
    return metrics.select(
        F.col("bench_run_id").alias("run_id"), F.lit(0).alias("epoch"),
        F.lit(None).cast("int").alias("step"),
        F.concat_ws("/", "model_name", "metric").alias("metric"), "value",
        F.current_timestamp().alias("logged_at"))


def log_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    """Appends every metric of each benchmarked model to a run log and reads them back."""
    path = new_folder(spark, "benchmark-log")
    rows = ev.evaluation_rows(read_table(spark, root, "predictions"),
                              read_table(spark, root, "holdout_conversations"))
    append_metrics(spark, run_log_entries(benchmark_metrics(
        ev.class_counts(rows, GROUP), read_table(spark, root, "batch_timings"))), path)
    return read_run_log(spark, path).select(
        F.col("run_id").alias("bench_run_id"),
        F.regexp_extract("metric", "^(.*)/([^/]*)$", 1).alias("model_name"),
        F.regexp_extract("metric", "^(.*)/([^/]*)$", 2).alias("metric"), "value")


def evaluate_models_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "evaluation")
    return evaluate_models(spark, read_table(spark, root, "predictions"),
                           read_table(spark, root, "holdout_conversations"),
                           read_table(spark, root, "batch_timings"),
                           read_table(spark, root, "model_catalog"), out, f"{out}/run_log")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements restating the scores and the comparison table.
SCORE_MODELS_SQL = f"""WITH {LATEST_CTE}, {HEADS_CTES},
v AS (SELECT l.* FROM latest l WHERE conv_key IN (SELECT conv_key FROM holdout_conversations)),
x AS (SELECT v.conv_key, h.model_name, h.W, h.b,
             CASE WHEN h.kind = 'scratch' THEN list_transform(range(len(h.dW)),
                    lambda j: tanh(list_dot_product(h.dW[j + 1], CAST(v.vec AS DOUBLE[])) + h.dB[j + 1]))
                  ELSE CAST(v.vec AS DOUBLE[]) END AS x
      FROM v, heads h),
z AS (SELECT conv_key, model_name,
             list_transform(range(3), lambda i: list_dot_product(W[i + 1], x) + b[i + 1]) AS logits,
             CAST((row_number() OVER (PARTITION BY model_name ORDER BY conv_key) - 1) // 16 AS INTEGER)
               AS batch_no FROM x)
SELECT model_name, conv_key, batch_no, logits, {q.argmax()} AS prediction FROM z"""

EVALUATE_MODELS_SQL = f"""{COUNTS_CTES},
speed AS (SELECT bench_run_id, model_name, 1000 * avg(seconds) AS time_per_batch_ms,
                 1000 * sum(seconds) / sum(n_rows) AS time_per_sample_ms,
                 sum(n_rows) / sum(seconds) AS samples_per_second
          FROM batch_timings WHERE NOT is_warmup GROUP BY 1, 2)
SELECT c.bench_run_id, c.model_name, coalesce(m.display_name, c.model_name) AS display_name,
       n_rows, {q.accuracy()} AS accuracy, {q.weighted(q.f1)} AS f1_weighted,
       {q.macro(q.f1)} AS f1_macro, {q.f1(0)} AS positive_f1, time_per_batch_ms,
       time_per_sample_ms, samples_per_second
FROM counts c LEFT JOIN model_catalog m USING (model_name)
LEFT JOIN speed s ON s.bench_run_id = c.bench_run_id AND s.model_name = c.model_name"""

_BENCHMARK_METRICS = {
    "accuracy": q.accuracy(), "f1_weighted": q.weighted(q.f1), "f1_macro": q.macro(q.f1),
    **{f"{name}_{metric.__name__}": metric(c) for c, name in enumerate(CLASSES)
       for metric in (q.precision, q.recall, q.f1)}}
_SPEED_METRICS = {"time_per_batch_ms": "1000 * avg(seconds)",
                  "time_per_sample_ms": "1000 * sum(seconds) / sum(n_rows)",
                  "samples_per_second": "sum(n_rows) / sum(seconds)"}
LOG_BENCHMARK_SQL = COUNTS_CTES + " " + " UNION ALL ".join(
    [f"SELECT bench_run_id, model_name, '{name}' AS metric, {value} AS value FROM counts"
     for name, value in _BENCHMARK_METRICS.items()]
    + [f"SELECT bench_run_id, model_name, '{name}', {value} FROM batch_timings "
       "SEMI JOIN counts USING (bench_run_id, model_name) WHERE NOT is_warmup GROUP BY 1, 2"
       for name, value in _SPEED_METRICS.items()])

ORACLE_SQL = {
    "log_benchmark": LOG_BENCHMARK_SQL,
    "score_models": SCORE_MODELS_SQL,
    "evaluate_models": EVALUATE_MODELS_SQL,
}
