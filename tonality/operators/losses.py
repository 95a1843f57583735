"""Per-row losses of labelled scored rows: log-softmax, smoothed targets, cross-entropy and the
three focal-loss weightings the trainers use, plus the validation loss per run and model.

All of it is JVM-side array maths; the log-sum-exp is computed once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.functions.arrays import (cross_entropy, focal_loss, log_softmax, log_sum_exp,
                                       smooth_targets)
from tonality.functions.labels import CLASSES, is_valid_label, label_id
from tonality.operators.corpus import drop_exact_repeats
from tonality.operators.evaluation import unique_predictions

GAMMA = 2.0
SMOOTHING = 0.1


def conversation_labels(*corpora: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """(conv_key, label) over corpora with disjoint keys: repeats once, valid labels only."""
    out = None
    for df in corpora:
        part = df.where(is_valid_label("customer_sentiment", classes)).select(
            "conv_key", label_id("customer_sentiment", classes).alias("label"))
        out = part if out is None else out.unionByName(part)
    return drop_exact_repeats(out)


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Unique predictions with logits whose conversation has a valid label, with ``label``
    and the row's ``log_probs``."""
    preds = unique_predictions(predictions).where(F.col("logits").isNotNull())
    return (preds.join(labels, "conv_key")
            .withColumn("_lse", log_sum_exp("logits"))
            .withColumn("log_probs", log_softmax("logits", F.col("_lse"))).drop("_lse"))


def log_probs(predictions: DataFrame) -> DataFrame:
    """(pred_id, log_probs); null logits give null."""
    p = unique_predictions(predictions)
    return p.select("pred_id", F.when(F.col("logits").isNotNull(),
                                      log_softmax("logits")).alias("log_probs"))


def smoothed(rows: DataFrame, k: int = 3, smoothing: float = SMOOTHING) -> DataFrame:
    return rows.select("pred_id", "label", smooth_targets("label", k, smoothing).alias("target"))


def with_weight(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Joins the true class's weight; the weights table has one row per class (broadcast)."""
    return rows.join(F.broadcast(weights.select("label", F.col("weight").alias("w"))), "label")


def cross_entropies(rows: DataFrame, weights: DataFrame, k: int = 3,
                    smoothing: float = SMOOTHING) -> DataFrame:
    """ce_plain (s = 0), ce_smooth (s = ``smoothing``) and ce_weighted = w * ce_plain."""
    r = with_weight(rows, weights)
    ce0 = cross_entropy("log_probs", "label", k, 0.0)
    ces = cross_entropy("log_probs", "label", k, smoothing)
    return r.select("pred_id", "label", ce0.alias("ce_plain"), ces.alias("ce_smooth"),
                    (F.col("w") * ce0).alias("ce_weighted"))


def focal_losses(rows: DataFrame, weights: DataFrame, k: int = 3, gamma: float = GAMMA,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """The trainers' focal-loss variants: outer (w * f(ce)) with and without smoothing, none
    (f(ce), weights ignored) with smoothing, and inner (f(w * ce)) without."""
    r = with_weight(rows, weights)
    r = (r.withColumn("_ce0", cross_entropy("log_probs", "label", k, 0.0))
         .withColumn("_ces", cross_entropy("log_probs", "label", k, smoothing)))
    w = F.col("w")
    return r.select(
        "pred_id", "label",
        focal_loss(F.col("_ces"), w, "outer", gamma).alias("outer_s01"),
        focal_loss(F.col("_ce0"), w, "outer", gamma).alias("outer_s0"),
        focal_loss(F.col("_ces"), w, "none", gamma).alias("none_s01"),
        focal_loss(F.col("_ce0"), w, "inner", gamma).alias("inner_s0"))


def epoch_loss(rows: DataFrame, weights: DataFrame, group_cols: Sequence[str] =
               ("bench_run_id", "model_name"), batch_col: str = "batch_no",
               gamma: float = GAMMA) -> DataFrame:
    """Validation loss per group as the trainer reports it: the mean over batches of each
    batch's mean row loss (a short batch counts as much as a full one), plus the row mean and
    the sum. Row loss: class-weighted focal loss without smoothing. Two partial aggregates."""
    r = with_weight(rows, weights).withColumn(
        "_loss", focal_loss(cross_entropy("log_probs", "label"), F.col("w"), "outer", gamma))
    per_batch = r.groupBy(*group_cols, batch_col).agg(
        F.avg("_loss").alias("_bmean"), F.sum("_loss").alias("_bsum"),
        F.count(F.lit(1)).alias("_bn"))
    return per_batch.groupBy(*group_cols).agg(
        F.sum("_bn").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_batches"),
        F.avg("_bmean").alias("loss_batch_mean"),
        (F.sum("_bsum") / F.sum("_bn")).alias("loss_row_mean"), F.sum("_bsum").alias("loss_sum"))
