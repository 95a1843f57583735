"""Training run history: de-duplicated metric deliveries, epoch tables, running bests, early
stopping and run summaries.

History rows arrive late and some are delivered twice; one row per (run_id, epoch, step,
metric) counts, wherever it arrived. Windows are partitioned by run, and a run has at most its
``max_epochs`` epoch rows, so no window grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_METRICS = ("train_loss", "val_loss", "val_accuracy", "val_f1", "val_f1_macro")
HISTORY_KEY = ["run_id", "epoch", "step", "metric"]
DEFAULT_PATIENCE = 5


def unique_deliveries(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, step, metric); repeats are exact copies."""
    return history.dropDuplicates(HISTORY_KEY)


def epoch_history(history: DataFrame, metrics=EPOCH_METRICS) -> DataFrame:
    """One row per (run_id, epoch) that logged any epoch metric, one column per metric (null
    when not logged, NaN kept). Takes de-duplicated history."""
    rows = history.where(F.col("metric").isin(list(metrics)))
    return rows.groupBy("run_id", "epoch").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def running_best(epochs: DataFrame, loss_col: str = "val_loss",
                 f1_col: str = "val_f1_macro") -> DataFrame:
    """Adds best_loss_before (lowest usable loss of earlier epochs, null if none),
    best_f1_before (highest usable F1 of earlier epochs, 0 if none) and improved (strictly
    lower loss or strictly higher F1, starting from an infinite loss and an F1 of 0; absent or NaN
    values never improve)."""
    before = (Window.partitionBy("run_id").orderBy("epoch")
              .rowsBetween(Window.unboundedPreceding, -1))
    loss, f1 = F.col(loss_col), F.col(f1_col)
    out = (epochs
           .withColumn("best_loss_before", F.min(F.when(_usable(loss), loss)).over(before))
           .withColumn("best_f1_before",
                       F.coalesce(F.max(F.when(_usable(f1), f1)).over(before), F.lit(0.0))))
    better_loss = _usable(loss) & (
        loss < F.coalesce("best_loss_before", F.lit(float("inf"))))
    better_f1 = _usable(f1) & (f1 > F.col("best_f1_before"))
    return out.withColumn("improved", F.coalesce(better_loss | better_f1, F.lit(False)))


def stopping_points(best: DataFrame, patience: Column) -> DataFrame:
    """Per epoch row adds ``stop_epoch`` (first epoch where the count of consecutive
    non-improving epochs reaches the patience, null if never) and ``counted`` (the epoch is
    at or before the stop). ``patience`` is a column (for example joined from the run table)."""
    order = Window.partitionBy("run_id").orderBy("epoch")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("run_id")
    idx = F.row_number().over(order) - 1
    out = (best.withColumn("_idx", idx)
           .withColumn("_last", F.max(F.when(F.col("improved"), F.col("_idx"))).over(upto))
           .withColumn("_stale", F.col("_idx") - F.coalesce(F.col("_last"), F.lit(-1)))
           .withColumn("stop_epoch", F.min(F.when(F.col("_stale") >= patience,
                                                  F.col("epoch"))).over(whole)))
    return (out.withColumn("counted", F.col("stop_epoch").isNull()
                           | (F.col("epoch") <= F.col("stop_epoch")))
            .drop("_idx", "_last", "_stale"))


def early_stop(epochs: DataFrame, runs: DataFrame | None = None,
               history: DataFrame | None = None,
               default_patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run: stop_epoch, kept_epoch (last improving epoch up to the stop), its val_loss and
    val_f1_macro, and epochs_run (stop + 1, else the epochs logged).

    ``epochs`` is an epoch table; ``runs`` (run_id, patience) supplies each run's patience;
    ``history`` (de-duplicated) counts the epochs logged, else ``epochs`` does."""
    e = epochs
    if runs is not None:
        e = e.join(runs.select("run_id", "patience"), "run_id", "left")
    else:
        e = e.withColumn("patience", F.lit(None).cast("int"))
    e = e.withColumn("patience", F.coalesce("patience", F.lit(default_patience)))
    pts = stopping_points(running_best(e), F.col("patience"))
    kept_key = F.when(F.col("counted") & F.col("improved"), F.col("epoch"))
    per_run = pts.groupBy("run_id").agg(
        F.min("stop_epoch").alias("stop_epoch"),
        F.max_by(F.struct("epoch", "val_loss", "val_f1_macro"), kept_key).alias("_kept"),
        F.max(kept_key).alias("_kept_epoch"))
    logged_src = history if history is not None else epochs
    logged = logged_src.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("int").alias("_logged"))
    out = logged.join(per_run, "run_id", "left")
    has_kept = F.col("_kept_epoch").isNotNull()
    return out.select(
        "run_id", F.col("stop_epoch").cast("int").alias("stop_epoch"),
        F.col("_kept_epoch").cast("int").alias("kept_epoch"),
        F.when(has_kept, F.col("_kept.val_loss")).alias("kept_val_loss"),
        F.when(has_kept, F.col("_kept.val_f1_macro")).alias("kept_val_f1_macro"),
        F.coalesce(F.col("stop_epoch") + 1, F.col("_logged")).cast("int").alias("epochs_run"))


def thin_steps(history: DataFrame, runs: DataFrame, every: int | None = None,
               every_by_mode: dict[str, int] | None = None) -> DataFrame:
    """Every n-th batch loss of each epoch from batch 0: n = ``every`` if given, else by run
    mode (scratch 10, finetune 5). Runs missing from ``runs`` are dropped."""
    every_by_mode = every_by_mode or {"scratch": 10, "finetune": 5}
    if every is None:
        n = None
        for mode, k in every_by_mode.items():
            n = (F.when(F.col("mode") == mode, F.lit(k)) if n is None
                 else n.when(F.col("mode") == mode, F.lit(k)))
    else:
        n = F.lit(every)
    rows = history.where(F.col("metric") == "batch_loss").join(
        runs.select("run_id", "mode"), "run_id")
    return (rows.where(F.pmod(F.col("step"), n) == 0)
            .select("run_id", "epoch", "step", "value"))


def train_loss_curve(history: DataFrame) -> DataFrame:
    """Per (run, epoch) with logged batch losses: count, mean, min, max, first and last step."""
    rows = history.where(F.col("metric") == "batch_loss")
    return rows.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_logged"), F.avg("value").alias("mean_batch_loss"),
        F.min("value").alias("min_batch_loss"), F.max("value").alias("max_batch_loss"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"))


def run_summary(history: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of ``runs``: settings, epochs logged, stop and kept epochs, the kept
    epoch's metrics and its mean logged batch loss. ``history`` is de-duplicated."""
    epochs = epoch_history(history)
    stops = early_stop(epochs, runs, history)
    logged = history.groupBy("run_id").agg(F.count_distinct("epoch").cast("int").alias("_n"))
    curve = train_loss_curve(history).select(
        "run_id", F.col("epoch").alias("kept_epoch"), "mean_batch_loss")
    at_kept = epochs.select("run_id", F.col("epoch").alias("kept_epoch"), *EPOCH_METRICS)
    out = (runs.select("run_id", "model_name", "mode")
           .join(logged, "run_id", "left")
           .join(stops.select("run_id", "stop_epoch", "kept_epoch"), "run_id", "left")
           .join(at_kept, ["run_id", "kept_epoch"], "left")
           .join(curve, ["run_id", "kept_epoch"], "left"))
    return out.select(
        "run_id", "model_name", "mode", F.coalesce("_n", F.lit(0)).alias("epochs_logged"),
        "stop_epoch", "kept_epoch", "val_loss", "val_accuracy", "val_f1", "val_f1_macro",
        "train_loss", F.col("mean_batch_loss").alias("mean_batch_loss_kept"))
