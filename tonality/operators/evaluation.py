"""Classification metrics computed from one aggregate per group.

``class_counts`` turns scored rows into one row per group (benchmark run, model, or any
segment) holding, for every class c, ``support_c`` (rows labelled c), ``predicted_c`` (rows
predicted c) and ``tp_c`` (both), plus row and correct counts. The aggregate combines map-side,
so a group with billions of rows costs no more shuffle than a small one, and every metric below
(confusion matrix, accuracy, per-class precision / recall / F1, weighted and macro F1, the
classification report, the model comparison) is a projection of those counts.

Conventions: a zero denominator gives 0; macro averages cover classes seen as a label or as a
prediction in the group; every declared class gets a row even when absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions.arrays import argmax, array_sum
from tonality.functions.labels import CLASSES, is_valid_label, label_id, label_name
from tonality.operators.corpus import drop_exact_repeats

GROUP = ("bench_run_id", "model_name")


def unique_predictions(predictions: DataFrame) -> DataFrame:
    """Retried writes removed: one row per ``pred_id`` (repeats are exact copies)."""
    return predictions.dropDuplicates(["pred_id"])


def with_prediction(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Adds ``prediction``: index of the largest logit, the lowest index on ties."""
    return df.withColumn("prediction", argmax(logits_col))


def test_labels(test: DataFrame, extra_cols: Sequence[str] = (),
                classes: Sequence[str] = CLASSES) -> DataFrame:
    """(conv_key, label, extra columns) of test rows with an exactly valid label, repeats once."""
    valid = test.where(is_valid_label("customer_sentiment", classes))
    return drop_exact_repeats(valid.select(
        "conv_key", label_id("customer_sentiment", classes).alias("label"), *extra_cols))


def evaluation_rows(predictions: DataFrame, test: DataFrame, extra_cols: Sequence[str] = (),
                    classes: Sequence[str] = CLASSES) -> DataFrame:
    """Scored rows with a true label: unique predictions with logits, on labelled test keys."""
    preds = unique_predictions(predictions).where(F.col("logits").isNotNull())
    return with_prediction(preds.join(test_labels(test, extra_cols, classes), "conv_key"))


def class_counts(rows: DataFrame, group_cols: Sequence[str] = GROUP, k: int = 3,
                 cells: bool = False) -> DataFrame:
    """Per group: n_rows, n_correct and support_c / predicted_c / tp_c for each class c; with
    ``cells`` also cell_i_j, the rows labelled i and predicted j."""
    lab, pred = F.col("label"), F.col("prediction")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(lab == pred).alias("n_correct")]
    for c in range(k):
        aggs += [F.count_if(lab == c).alias(f"support_{c}"),
                 F.count_if(pred == c).alias(f"predicted_{c}"),
                 F.count_if((lab == c) & (pred == c)).alias(f"tp_{c}")]
    if cells:
        aggs += [F.count_if((lab == i) & (pred == j)).alias(f"cell_{i}_{j}")
                 for i in range(k) for j in range(k)]
    return rows.groupBy(*group_cols).agg(*aggs)


def confusion_from_counts(counts: DataFrame, group_cols: Sequence[str] = GROUP,
                          k: int = 3) -> DataFrame:
    """The confusion matrix in long form from counts made with ``cells=True``."""
    cells = [F.struct(F.lit(i).alias("label"), F.lit(j).alias("prediction"),
                      F.col(f"cell_{i}_{j}").alias("n")) for i in range(k) for j in range(k)]
    return (counts.select(*group_cols, F.explode(F.array(*cells)).alias("c"))
            .select(*group_cols, "c.label", "c.prediction", "c.n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _precision(c: int) -> Column:
    return _ratio(F.col(f"tp_{c}"), F.col(f"predicted_{c}"))


def _recall(c: int) -> Column:
    return _ratio(F.col(f"tp_{c}"), F.col(f"support_{c}"))


def _f1(c: int) -> Column:
    return _ratio(2 * F.col(f"tp_{c}"), F.col(f"predicted_{c}") + F.col(f"support_{c}"))


def _seen(c: int) -> Column:
    return ((F.col(f"support_{c}") + F.col(f"predicted_{c}")) > 0).cast("int")


def _macro(metric, k: int) -> Column:
    return (sum(metric(c) * _seen(c) for c in range(k))
            / sum(_seen(c) for c in range(k)).cast("double"))


def _weighted(metric, k: int) -> Column:
    return _ratio(sum(metric(c) * F.col(f"support_{c}") for c in range(k)),
                  sum(F.col(f"support_{c}") for c in range(k)))


def accuracy_col() -> Column:
    return _ratio(F.col("n_correct"), F.col("n_rows"))


def f1_macro(k: int = 3) -> Column:
    return _macro(_f1, k)


def f1_weighted(k: int = 3) -> Column:
    return _weighted(_f1, k)


def class_f1(c: int) -> Column:
    return _f1(c)


def confusion_matrix(rows: DataFrame, group_cols: Sequence[str] = GROUP, k: int = 3) -> DataFrame:
    """n for every (label, prediction) pair of every group, zeros included, in one aggregate."""
    lab, pred = F.col("label"), F.col("prediction")
    cells = [F.struct(F.lit(i).alias("label"), F.lit(j).alias("prediction"),
                      F.count_if((lab == i) & (pred == j)).alias("n"))
             for i in range(k) for j in range(k)]
    return (rows.groupBy(*group_cols).agg(F.array(*cells).alias("_cells"))
            .select(*group_cols, F.explode("_cells").alias("c"))
            .select(*group_cols, "c.label", "c.prediction", "c.n"))


def accuracy(counts: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    return counts.select(*group_cols, "n_rows", "n_correct", accuracy_col().alias("accuracy"))


def per_class_metrics(counts: DataFrame, group_cols: Sequence[str] = GROUP,
                      classes: Sequence[str] = CLASSES) -> DataFrame:
    """One row per group and declared class: precision, recall, f1 and support."""
    rows = [F.struct(F.lit(c).alias("label"), F.lit(name).alias("class_name"),
                     _precision(c).alias("precision"), _recall(c).alias("recall"),
                     _f1(c).alias("f1"), F.col(f"support_{c}").alias("support"))
            for c, name in enumerate(classes)]
    return (counts.select(*group_cols, F.explode(F.array(*rows)).alias("m"))
            .select(*group_cols, "m.label", "m.class_name", "m.precision", "m.recall",
                    "m.f1", "m.support"))


def f1_averages(counts: DataFrame, group_cols: Sequence[str] = GROUP, k: int = 3) -> DataFrame:
    return counts.select(*group_cols, f1_weighted(k).alias("f1_weighted"),
                         f1_macro(k).alias("f1_macro"))


def classification_report(counts: DataFrame, group_cols: Sequence[str] = GROUP,
                          classes: Sequence[str] = CLASSES) -> DataFrame:
    """Class rows, then accuracy, macro avg and weighted avg rows, per group."""
    k = len(classes)
    n = F.col("n_rows")
    null = F.lit(None).cast("double")
    rows = [F.struct(F.lit(name).alias("row_name"), _precision(c).alias("precision"),
                     _recall(c).alias("recall"), _f1(c).alias("f1"),
                     F.col(f"support_{c}").alias("support"))
            for c, name in enumerate(classes)]
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), null.alias("precision"),
                         null.alias("recall"), accuracy_col().alias("f1"), n.alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("row_name"),
                         _macro(_precision, k).alias("precision"),
                         _macro(_recall, k).alias("recall"), _macro(_f1, k).alias("f1"),
                         n.alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_name"),
                         _weighted(_precision, k).alias("precision"),
                         _weighted(_recall, k).alias("recall"), _weighted(_f1, k).alias("f1"),
                         n.alias("support")))
    return (counts.select(*group_cols, F.explode(F.array(*rows)).alias("m"))
            .select(*group_cols, "m.row_name", "m.precision", "m.recall", "m.f1", "m.support"))


def display_names(catalog: DataFrame) -> DataFrame:
    """(model_name, display_name) of catalogued models; a null display name is left null."""
    return catalog.select("model_name", F.col("display_name").alias("_display"))


def compare_models(counts: DataFrame, catalog: DataFrame, group_cols: Sequence[str] = GROUP,
                   k: int = 3, positive: int = 0) -> DataFrame:
    """One row per group: display name (catalogue name, else the model key), accuracy,
    weighted F1, macro F1 and the positive class's F1."""
    named = counts.join(display_names(catalog), "model_name", "left")
    return named.select(*group_cols,
                        F.coalesce("_display", "model_name").alias("display_name"),
                        accuracy_col().alias("accuracy"), f1_weighted(k).alias("f1_weighted"),
                        f1_macro(k).alias("f1_macro"), _f1(positive).alias("positive_f1"))


def throughput(timings: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Scoring speed from measured batches, warm-up passes excluded: rows actually scored, not
    batch size times batches."""
    t = timings.where(~F.col("is_warmup"))
    agg = t.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n_rows").cast("bigint").alias("n_samples"),
        F.sum("seconds").alias("total_seconds"), F.avg("seconds").alias("_mean"))
    return agg.select(*group_cols, "n_batches", "n_samples", "total_seconds",
                      (F.col("_mean") * 1000.0).alias("time_per_batch_ms"),
                      F.try_divide(F.col("total_seconds") * 1000.0, F.col("n_samples"))
                      .alias("time_per_sample_ms"),
                      F.try_divide(F.col("n_samples").cast("double"), F.col("total_seconds"))
                      .alias("samples_per_second"))


def model_agreement(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """For each run and model pair a < b: conversations scored by both and how often their
    predictions agree. A model's latest prediction (largest pred_id) per conversation counts.

    Each conversation becomes one row with a column per model, and pair counts are conditional
    sums over those rows, so no pair rows are generated. ``models`` is the list of model names
    (the model catalogue, or the distinct names in the predictions)."""
    preds = with_prediction(unique_predictions(predictions).where(F.col("logits").isNotNull()))
    latest = preds.groupBy("bench_run_id", "model_name", "conv_key").agg(
        F.max_by("prediction", "pred_id").alias("prediction"))
    models = sorted(set(models))
    wide = latest.groupBy("bench_run_id", "conv_key").agg(
        *[F.max(F.when(F.col("model_name") == m, F.col("prediction"))).alias(f"_m{i}")
          for i, m in enumerate(models)])
    pairs = [(i, j) for i in range(len(models)) for j in range(i + 1, len(models))]
    if not pairs:
        return latest.select("bench_run_id", F.col("model_name").alias("model_a"),
                             F.col("model_name").alias("model_b"),
                             F.lit(0).cast("bigint").alias("n_common"),
                             F.lit(0).cast("bigint").alias("n_agree"),
                             F.lit(0.0).alias("agreement")).limit(0)
    cells = []
    for i, j in pairs:
        a, b = F.col(f"_m{i}"), F.col(f"_m{j}")
        cells.append(F.struct(F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"),
                              F.count_if(a.isNotNull() & b.isNotNull()).alias("n_common"),
                              F.count_if(a == b).alias("n_agree")))
    out = (wide.groupBy("bench_run_id").agg(F.array(*cells).alias("_p"))
           .select("bench_run_id", F.explode("_p").alias("p"))
           .select("bench_run_id", "p.model_a", "p.model_b", "p.n_common", "p.n_agree")
           .where(F.col("n_common") > 0))
    return out.withColumn("agreement", F.col("n_agree") / F.col("n_common"))


def prediction_names(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    return df.withColumn("prediction_name", label_name("prediction", classes))


def confidence_calibration(rows: DataFrame, group_cols: Sequence[str] = GROUP,
                           bins: int = 10, logits_col: str = "logits") -> DataFrame:
    """How well each model's confidence matches its hit rate.

    Confidence is the softmax probability of the predicted class, ``1 / sum(exp(z - max z))``.
    Rows fall into ``bins`` equal-width confidence bins over [0, 1] (a confidence of exactly 1
    joins the last bin). Per group and non-empty bin: rows, mean confidence, accuracy and the
    absolute gap between the two. ``rows`` are scored rows with ``label`` and ``prediction``;
    one partial aggregate per group and bin, so a model with most of the rows splits evenly."""
    z = F.col(logits_col)
    m = F.array_max(z)
    conf = F.lit(1.0) / array_sum(F.transform(z, lambda x: F.exp(x - m)))
    scored = rows.select(*group_cols, "label", "prediction", conf.alias("_conf"))
    b = F.least(F.floor(F.col("_conf") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per = scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("_conf").alias("mean_confidence"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return per.withColumn("gap", F.abs(F.col("mean_confidence") - F.col("accuracy")))
