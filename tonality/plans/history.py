"""Training-history jobs over ``run_history`` and ``training_runs``: the run log, thinned
curves, epoch tables, running bests, early stopping and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonality.operators import history as h
from tonality.sources.run_log import append_metrics, read_run_log
from tonality.sources.tables import read_table
from tonality.sources.workspace import new_folder


def _history(spark, root):
    return h.unique_deliveries(read_table(spark, root, "run_history"))


def _runs(spark, root):
    return read_table(spark, root, "training_runs")


def log_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Appends every delivery of the history to a fresh run log and returns the log."""
    path = new_folder(spark, "run-log")
    append_metrics(spark, read_table(spark, root, "run_history"), path)
    return read_run_log(spark, path)


def thin_steps_job(spark: SparkSession, root: str) -> DataFrame:
    return h.thin_steps(_history(spark, root), _runs(spark, root))


def epoch_history_job(spark: SparkSession, root: str) -> DataFrame:
    return h.epoch_history(_history(spark, root)).select(
        "run_id", "epoch", "train_loss", "val_loss", "val_accuracy", "val_f1", "val_f1_macro")


def running_best_job(spark: SparkSession, root: str) -> DataFrame:
    return h.running_best(h.epoch_history(_history(spark, root))).select(
        "run_id", "epoch", "val_loss", "val_f1_macro", "best_loss_before", "best_f1_before",
        "improved")


def early_stop_job(spark: SparkSession, root: str) -> DataFrame:
    hist = _history(spark, root)
    return h.early_stop(h.epoch_history(hist), _runs(spark, root), hist)


def train_loss_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return h.train_loss_curve(_history(spark, root))


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return h.run_summary(_history(spark, root), _runs(spark, root))


def overfit_gap(hist: DataFrame, runs: DataFrame) -> DataFrame:
    """Validation loss minus training loss per run and epoch, its change since the last epoch that
    has one, and the epoch where early stopping ends the run. Takes de-duplicated history."""
    gap = F.col("val_loss") - F.col("train_loss")
    gap = F.when(~F.isnan(gap) & (F.abs(gap) != float("inf")), gap)
    before = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = h.epoch_history(hist, ["train_loss", "val_loss"]).withColumn("loss_gap", gap)
    rows = rows.withColumn("gap_change", F.col("loss_gap") - F.last(
        "loss_gap", ignorenulls=True).over(before))
    stops = h.early_stop(h.epoch_history(hist), runs, hist).select("run_id", "stop_epoch")
    return rows.join(stops, "run_id", "left").select(
        "run_id", "epoch", "train_loss", "val_loss", "loss_gap", "gap_change", "stop_epoch")


def overfit_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return overfit_gap(_history(spark, root), _runs(spark, root))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements restating the history rules with plain windows.
_HIST = "hist AS (SELECT DISTINCT ON (run_id, epoch, step, metric) * FROM run_history)"
_EPOCHS = _HIST + ", eh AS (SELECT run_id, epoch, " + ", ".join(
    f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in h.EPOCH_METRICS) + \
    f" FROM hist WHERE metric IN ({', '.join(repr(m) for m in h.EPOCH_METRICS)}) GROUP BY 1, 2)"
_BEST = _EPOCHS + """,
rb0 AS (SELECT *, min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER w AS best_loss_before,
               coalesce(max(CASE WHEN NOT isnan(val_f1_macro) THEN val_f1_macro END) OVER w, 0.0)
                 AS best_f1_before
        FROM eh WINDOW w AS (PARTITION BY run_id ORDER BY epoch
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rb AS (SELECT *, coalesce((val_loss IS NOT NULL AND NOT isnan(val_loss)
                           AND val_loss < coalesce(best_loss_before, CAST('inf' AS DOUBLE)))
                          OR (val_f1_macro IS NOT NULL AND NOT isnan(val_f1_macro)
                              AND val_f1_macro > best_f1_before), false) AS improved FROM rb0)"""
_STOP = _BEST + """,
st0 AS (SELECT rb.*, coalesce(tr.patience, 5) AS p,
               row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS i
        FROM rb LEFT JOIN training_runs tr USING (run_id)),
st AS (SELECT *, i - coalesce(max(CASE WHEN improved THEN i END) OVER (
                   PARTITION BY run_id ORDER BY epoch
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS stale FROM st0),
stop AS (SELECT run_id, min(CASE WHEN stale >= p THEN epoch END) AS stop_epoch FROM st GROUP BY 1),
kept AS (SELECT st.run_id, max(CASE WHEN improved AND (stop_epoch IS NULL OR epoch <= stop_epoch)
                                    THEN epoch END) AS kept_epoch
         FROM st JOIN stop USING (run_id) GROUP BY 1),
logged AS (SELECT run_id, count(DISTINCT epoch) AS n FROM hist GROUP BY 1),
es AS (SELECT l.run_id, CAST(s.stop_epoch AS INTEGER) AS stop_epoch,
              CAST(k.kept_epoch AS INTEGER) AS kept_epoch, e.val_loss AS kept_val_loss,
              e.val_f1_macro AS kept_val_f1_macro,
              CAST(coalesce(s.stop_epoch + 1, l.n) AS INTEGER) AS epochs_run
       FROM logged l LEFT JOIN kept k ON k.run_id = l.run_id
       LEFT JOIN stop s ON s.run_id = l.run_id
       LEFT JOIN eh e ON e.run_id = k.run_id AND e.epoch = k.kept_epoch)"""

LOG_METRICS_SQL = """
SELECT run_id, epoch, step, metric, arg_min(value, logged_at) AS value, min(logged_at) AS logged_at
FROM run_history GROUP BY run_id, epoch, step, metric"""

THIN_STEPS_SQL = f"""WITH {_HIST}
SELECT h.run_id, h.epoch, h.step, h.value FROM hist h JOIN training_runs r USING (run_id)
WHERE h.metric = 'batch_loss'
  AND h.step % (CASE r.mode WHEN 'scratch' THEN 10 WHEN 'finetune' THEN 5 END) = 0"""

EPOCH_HISTORY_SQL = (f"WITH {_EPOCHS} SELECT run_id, epoch, train_loss, val_loss, val_accuracy, "
                     "val_f1, val_f1_macro FROM eh")

RUNNING_BEST_SQL = (f"WITH {_BEST} SELECT run_id, epoch, val_loss, val_f1_macro, "
                    "best_loss_before, best_f1_before, improved FROM rb")

EARLY_STOP_SQL = f"WITH {_STOP} SELECT * FROM es"

TRAIN_LOSS_CURVE_SQL = f"""WITH {_HIST}
SELECT run_id, epoch, count(*) AS n_logged, avg(value) AS mean_batch_loss,
       min(value) AS min_batch_loss, max(value) AS max_batch_loss,
       min(step) AS first_step, max(step) AS last_step
FROM hist WHERE metric = 'batch_loss' GROUP BY 1, 2"""

RUN_SUMMARY_SQL = f"""WITH {_STOP},
curve AS (SELECT run_id, epoch, avg(value) AS m FROM hist WHERE metric = 'batch_loss' GROUP BY 1, 2)
SELECT r.run_id, r.model_name, r.mode, CAST(coalesce(l.n, 0) AS INTEGER) AS epochs_logged,
       es.stop_epoch, es.kept_epoch, e.val_loss, e.val_accuracy, e.val_f1, e.val_f1_macro,
       e.train_loss, c.m AS mean_batch_loss_kept
FROM training_runs r LEFT JOIN logged l USING (run_id) LEFT JOIN es USING (run_id)
LEFT JOIN eh e ON e.run_id = r.run_id AND e.epoch = es.kept_epoch
LEFT JOIN curve c ON c.run_id = r.run_id AND c.epoch = es.kept_epoch"""

OVERFIT_GAP_SQL = f"""WITH {_STOP},
gaps AS (SELECT run_id, epoch, train_loss, val_loss,
                CASE WHEN isfinite(val_loss - train_loss) THEN val_loss - train_loss END AS loss_gap
         FROM eh WHERE train_loss IS NOT NULL OR val_loss IS NOT NULL)
SELECT g.run_id, g.epoch, train_loss, val_loss, loss_gap,
       loss_gap - last_value(loss_gap IGNORE NULLS) OVER (
         PARTITION BY g.run_id ORDER BY g.epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS gap_change, es.stop_epoch
FROM gaps g LEFT JOIN es USING (run_id)"""

ORACLE_SQL = {
    "overfit_gap": OVERFIT_GAP_SQL,
    "log_metrics": LOG_METRICS_SQL,
    "thin_steps": THIN_STEPS_SQL,
    "epoch_history": EPOCH_HISTORY_SQL,
    "running_best": RUNNING_BEST_SQL,
    "early_stop": EARLY_STOP_SQL,
    "train_loss_curve": TRAIN_LOSS_CURVE_SQL,
    "run_summary": RUN_SUMMARY_SQL,
}
