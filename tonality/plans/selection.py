"""Jobs that train many heads at once to judge data and settings: cross-validation, a search over
settings for the rare positive class, and learning curves. All heads of a job learn in the same
Spark job per epoch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.arrays import argmax
from tonality.functions.hashing import hash52, hash_bucket
from tonality.operators import evaluation as ev
from tonality.operators import sampling
from tonality.operators.ranking import bucketed_rank
from tonality.operators.training import Objective, weights_table
from tonality.operators.vectors import Head, head_logits
from tonality.plans.training import Fit, copies, fit_heads, labelled_vectors
from tonality.sources.model_store import write_model_table
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize, new_folder

RANK_BITS = 12


def ranked_within_class(rows: DataFrame, seed: int, *parts: str, rank: str = "rank") -> DataFrame:
    """Adds the exact 0-based place of each row in a random order of its class (and ``parts``), which
    depends on seed and key alone."""
    hashed = materialize(rows.withColumn("_h", hash52(F.lit(seed), *map(F.col, parts), "conv_key")),
                         "ranked-rows")
    return bucketed_rank(hashed, ["label", *parts], ["_h", "conv_key"],
                         hash_bucket(F.col("_h"), RANK_BITS), rank).drop("_h")


# --------------------------------------------------------------------------- cross-validation
def cross_validate_head(spark: SparkSession, vecs: DataFrame, train: DataFrame, out: str,
                        folds: int = 5, seed: int = 42) -> DataFrame:
    """Scores every labelled conversation with a head that never saw it: conv_key, label, fold, logits
    and prediction.

    Rows are dealt into folds evenly within each class. The head of a fold learns from the other folds
    alone; a fifth of those rows decides when it stops. Accuracy and macro F1 of each fold are in
    ``out/fold_metrics``."""
    rank = F.col("rank")
    rows = ranked_within_class(labelled_vectors(vecs, train), seed).withColumns({
        "fold": (rank % folds).cast("int"), "held": F.floor(rank / folds) % 5 == 0})
    rows = materialize(rows.drop("rank"), "folds")
    own = [F.col("fold") == fold for fold in range(folds)]
    fits = fit_heads(spark, rows.select(
        "*", F.array(*(F.when(each | F.col("held"), 0.0).otherwise(copies()) for each in own))
        .alias("weights"),
        F.array(*(F.when(~each & F.col("held"), 1.0).otherwise(0.0) for each in own)).alias("checks")),
        [Objective(copies=True)] * folds, out)
    logits = F.coalesce(*(F.when(each, head_logits("vec", as_head(fit)))
                          for each, fit in zip(own, fits, strict=True)))
    scored = materialize(rows.select("conv_key", "label", "fold", logits.alias("logits"))
                         .withColumn("prediction", argmax("logits")), "cross-validated")
    counts = ev.class_counts(scored, ["fold"])
    ev.accuracy(counts, ["fold"]).join(ev.f1_averages(counts, ["fold"]), "fold").write.mode(
        "overwrite").parquet(f"{out}/fold_metrics")
    return scored


def as_head(fit: Fit, name: str = "head") -> Head:
    return Head(name, "linear", fit.params["out.weight"].tolist(), fit.params["out.bias"].tolist())


def cross_validate_head_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_validate_head(spark, read_table(spark, root, "conversation_vectors"),
                               read_table(spark, root, "support_conversations"),
                               new_folder(spark, "cross-validation"))


# --------------------------------------------------------------------------- settings
def tune_head(spark: SparkSession, vecs: DataFrame, train: DataFrame, out: str,
              gammas: Sequence[float] = (0.0, 1.0, 2.0), smoothings: Sequence[float] = (0.0, 0.1),
              rare_copies: Sequence[int] = (1, 4), model_name: str = "tuned_head") -> DataFrame:
    """Trains a head with every combination of focal gamma, label smoothing and copies of positive
    rows, and ranks them by validation macro F1, ties by the settings.

    All heads share one split. The best one is written to ``out/model``, and the metrics of all
    combinations to ``out/run_log``, as runs 1, 2, ... in the order of the settings."""
    settings = list(product(gammas, smoothings, rare_copies))
    split = sampling.stratified_split(labelled_vectors(vecs, train))
    validates = F.col("split") == "validation"
    rows = materialize(split.select(
        "*", F.array(*(F.when(validates, 0.0).otherwise(copies(rare=each)) for *_, each in settings))
        .alias("weights"),
        F.array_repeat(F.when(validates, 1.0).otherwise(0.0), len(settings)).alias("checks")),
        "tuning-rows")
    fits = fit_heads(spark, rows, [Objective(gamma, smoothing, True)
                                   for gamma, smoothing, _ in settings], out)
    n_validation = rows.where(validates).count()
    kept = [fit.history[fit.kept] for fit in fits]
    order = sorted(range(len(settings)),
                   key=lambda i: (-round(kept[i]["val_f1_macro"], 9), settings[i]))
    write_model_table(weights_table(spark, model_name, fits[order[0]].params), f"{out}/model")
    return spark.createDataFrame(
        [(*map(float, settings[i][:2]), settings[i][2], n_validation, kept[i]["val_accuracy"],
          kept[i]["val_f1_macro"], kept[i]["positive_f1"], rank) for rank, i in enumerate(order, 1)],
        "gamma double, smoothing double, copies int, n_validation bigint, accuracy double, "
        "f1_macro double, positive_f1 double, rank int")


def tune_head_job(spark: SparkSession, root: str) -> DataFrame:
    return tune_head(spark, read_table(spark, root, "conversation_vectors"),
                     read_table(spark, root, "support_conversations"), new_folder(spark, "tuning"))


# --------------------------------------------------------------------------- amount of data
def learning_curve(spark: SparkSession, vecs: DataFrame, train: DataFrame, out: str,
                   percents: Sequence[int] = (10, 20, 40, 70, 100), draws: int = 5,
                   seed: int = 42) -> DataFrame:
    """Validation quality of heads that learn from growing parts of the training rows, in several
    random draws: draw, percent, n_train, n_positive, accuracy, f1_macro and positive_f1.

    A part holds the first rows of each class in the draw's random order, rounded up, so it contains
    the smaller ones. All heads are judged on the same validation rows."""
    split = materialize(sampling.stratified_split(labelled_vectors(vecs, train)), "curve-rows")
    learned, held = (split.where(F.col("split") == name) for name in ("train", "validation"))
    sizes = {row["label"]: row["count"] for row in learned.groupBy("label").count().collect()}
    drawn = learned.select("conv_key", "label", F.explode(F.sequence(
        F.lit(0), F.lit(draws - 1))).alias("draw"))
    ranks = ranked_within_class(drawn, seed, "draw").groupBy("conv_key").agg(
        F.map_from_entries(F.collect_list(F.struct("draw", "rank"))).alias("ranks"))
    parts = [(draw, percent) for draw in range(draws) for percent in percents]
    n_of = {percent: {label: -(-percent * n // 100) for label, n in sizes.items()}
            for percent in percents}

    def weight(draw: int, percent: int) -> Column:
        places = F.create_map(*(F.lit(x) for pair in n_of[percent].items() for x in pair))
        return F.when(F.col("ranks")[draw] < places[F.col("label")], copies()).otherwise(0.0)

    none = F.array_repeat(F.lit(0.0), len(parts))
    rows = learned.join(ranks, "conv_key").select(
        "conv_key", "label", "vec", F.array(*(weight(*part) for part in parts)).alias("weights"),
        none.alias("checks")).unionByName(held.select(
            "conv_key", "label", "vec", none.alias("weights"),
            F.array_repeat(F.lit(1.0), len(parts)).alias("checks")))
    fits = fit_heads(spark, rows, [Objective(copies=True)] * len(parts), out)
    found = []
    for (draw, percent), fit in zip(parts, fits, strict=True):
        kept = fit.history[fit.kept] if fit.kept is not None else {}
        found.append((draw, percent, sum(n_of[percent].values()), n_of[percent].get(0, 0),
                      *(kept.get(name, math.nan) for name in (
                          "val_accuracy", "val_f1_macro", "positive_f1"))))
    return spark.createDataFrame(found, "draw int, percent int, n_train bigint, n_positive bigint, "
                                        "accuracy double, f1_macro double, positive_f1 double")


def learning_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return learning_curve(spark, read_table(spark, root, "conversation_vectors"),
                          read_table(spark, root, "support_conversations"),
                          new_folder(spark, "learning-curve"))
