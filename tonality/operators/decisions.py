"""From scores to decisions: how sure a metric is, where to call the rare class, which model to
trust."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonality.operators import evaluation as ev
from tonality.sources.workspace import materialize, ship_package

#: Ranges of probabilities that are counted side by side when a threshold is searched.
RANGES = 256


def metric_intervals(rows: DataFrame, k: int = 3, resamples: int = 10_000, share: float = 0.95,
                     seed: int = 5) -> DataFrame:
    """Bootstrap intervals of accuracy and macro F1 per benchmark run and model.

    Both metrics depend on the confusion matrix alone, and drawing n rows with replacement is one
    multinomial draw of its cells. So only the k * k counts of a group reach Python, however
    many rows it has. The draws follow from the seed, the run and the model.
    """
    ship_package(rows.sparkSession)
    cells = [f"cell_{i}_{j}" for i in range(k) for j in range(k)]
    counts = ev.class_counts(rows, ev.GROUP, k, cells=True).select(
        *ev.GROUP, F.array(*cells).alias("cells"),
        F.xxhash64(F.lit(seed), *ev.GROUP).alias("key"))

    def resample(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for run, model, group, key in batch.itertuples(index=False):
                group = np.asarray(group, np.int64)
                n = int(group.sum())
                draws = np.random.default_rng(key % (1 << 64)).multinomial(n, group / n, resamples)
                low, high = (np.quantile(_metrics(draws, k), q, axis=0, method="inverted_cdf")
                             for q in ((1 - share) / 2, (1 + share) / 2))
                value = _metrics(group[None], k)[0]
                found += [(run, model, name, n, value[i], low[i], high[i])
                          for i, name in enumerate(("accuracy", "f1_macro"))]
            yield pd.DataFrame(found, columns=["bench_run_id", "model_name", "metric", "n_rows",
                                               "value", "low", "high"])

    return counts.mapInPandas(resample, "bench_run_id bigint, model_name string, metric string, "
                                        "n_rows bigint, value double, low double, high double")


def _metrics(cells: np.ndarray, k: int) -> np.ndarray:
    """Accuracy and macro F1 over the classes seen, for each row of confusion cells."""
    matrix = cells.reshape(-1, k, k)
    right = np.diagonal(matrix, axis1=1, axis2=2)
    seen = matrix.sum(1) + matrix.sum(2)
    f1 = 2 * right / np.maximum(seen, 1)
    return np.stack([right.sum(1) / matrix.sum((1, 2)), f1.sum(1) / (seen > 0).sum(1)], axis=1)


def class_probability(logits: str, label: int) -> Column:
    """Softmax probability of one class to 9 decimals."""
    z = F.col(logits)
    shifted = F.transform(z, lambda x: F.exp(x - F.array_max(z)))
    return F.round(shifted[label] / F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x), 9)


def _f1(hits: Column, called_and_labelled: Column) -> Column:
    return F.coalesce(2 * hits / F.nullif(called_and_labelled, F.lit(0)), F.lit(0.0))


def best_thresholds(rows: DataFrame, group_cols: Sequence[str] = ev.GROUP) -> DataFrame:
    """The probability from which calling a row positive gives the highest F1, per group.

    ``rows`` has ``p`` and ``positive`` (boolean). Returns the groups with threshold, the largest
    on ties, and tuning_f1; both are null without a positive row. Rows are counted per distinct
    probability first. Running counts are then taken inside ranges of probabilities, on top of
    the totals of the ranges above, so no task sorts a whole group.
    """
    values = materialize(rows.groupBy(*group_cols, "p").agg(
        F.count("*").alias("n"), F.count_if("positive").alias("hits")), "probabilities")
    cuts = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    groups = values.groupBy(*group_cols).agg(
        F.percentile_approx("p", cuts, 10_000).alias("cuts"), F.sum("hits").alias("positives"))
    ranged = values.join(groups, [*group_cols]).withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut <= F.col("p")))).drop("cuts")
    above = Window.partitionBy(*group_cols).orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group_cols, "range").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        *group_cols, "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("hits_above"))
    inside = Window.partitionBy(*group_cols, "range").orderBy(F.desc("p"))
    called = F.col("n_above") + F.sum("n").over(inside)
    hits = F.col("hits_above") + F.sum("hits").over(inside)
    scored = ranged.join(totals, [*group_cols, "range"]).select(
        *group_cols, "positives", "p", _f1(hits, called + F.col("positives")).alias("f1"))
    best = F.max(F.when(F.col("positives") > 0, F.struct("f1", "p")))
    return scored.groupBy(*group_cols).agg(best.alias("best")).select(
        *group_cols, F.col("best.p").alias("threshold"), F.col("best.f1").alias("tuning_f1"))


def threshold_gain(rows: DataFrame, thresholds: DataFrame,
                   group_cols: Sequence[str] = ev.GROUP) -> DataFrame:
    """F1 of the positive class on other rows, with each group's threshold and with the usual rule
    that the largest logit wins. ``rows`` has ``p``, ``positive`` and ``largest`` (boolean)."""
    joined = thresholds.join(rows, [*group_cols], "left")
    over = F.col("p") >= F.col("threshold")

    def f1(called: Column) -> Column:
        return _f1(F.count_if(called & F.col("positive")),
                   F.count_if(called) + F.count_if("positive"))

    return joined.groupBy(*group_cols, "threshold", "tuning_f1").agg(
        F.count("p").alias("n_test"), f1(over).alias("test_f1"),
        f1(F.col("largest")).alias("argmax_f1")).withColumn(
        "test_f1", F.when(F.col("threshold").isNotNull(), F.col("test_f1")))


def best_model(counts: DataFrame) -> str | None:
    """The model with the highest macro F1, to 9 decimals, in the latest benchmark run of
    ``counts``; the first by name on ties, None without counts."""
    best = counts.select("bench_run_id", "model_name", F.round(ev.f1_macro(), 9).alias("f1")) \
        .orderBy(F.desc("bench_run_id"), F.desc("f1"), "model_name").first()
    return best and best.model_name
