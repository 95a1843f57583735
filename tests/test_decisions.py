"""Intervals, thresholds and filled labels on small rows with known answers."""

import numpy as np

from tonality.operators import decisions
from tonality.plans.decisions import fill_missing_labels

GROUPED = "bench_run_id bigint, model_name string"


def test_intervals_match_resampled_rows(spark):
    rows = [(1, "m", i % 3, i % 3 if i % 4 else (i + 1) % 3) for i in range(60)]
    rows += [(1, "sure", 1, 1)] * 5
    df = spark.createDataFrame(rows, f"{GROUPED}, label int, prediction int")
    first = decisions.metric_intervals(df).collect()
    assert sorted(first) == sorted(decisions.metric_intervals(df.repartition(5)).collect())
    got = {(r.model_name, r.metric): r for r in first}
    assert all((r.n_rows, r.value, r.low, r.high) == (5, 1.0, 1.0, 1.0)
               for (model, _), r in got.items() if model == "sure")
    right = np.array([label == found for _, model, label, found in rows if model == "m"])
    draws = np.random.default_rng(1).choice(right, (20_000, 60)).mean(axis=1)
    found = got["m", "accuracy"]
    assert found.value == right.mean()
    for value, q in ((found.low, 0.025), (found.high, 0.975)):
        assert (draws < value - 1e-9).mean() <= q + 0.02
        assert (draws <= value + 1e-9).mean() >= q - 0.02


def test_threshold_is_the_best_of_all(spark):
    rng = np.random.default_rng(2)
    rows = [(1, "m", round(float(p), 2), bool(rng.random() < p)) for p in rng.random(2000) ** 3]
    rows += [(2, "none", 0.5, False)]
    got = {r.model_name: r for r in decisions.best_thresholds(
        spark.createDataFrame(rows, f"{GROUPED}, p double, positive boolean")).collect()}
    p, positive = (np.array([row[i] for row in rows[:-1]]) for i in (2, 3))
    best = max((2 * (positive & (p >= cut)).sum() / ((p >= cut).sum() + positive.sum()), cut)
               for cut in set(p.tolist()))
    assert (got["m"].tuning_f1, got["m"].threshold) == best
    assert got["none"].threshold is None and got["none"].tuning_f1 is None


def test_labels_stay_and_gaps_are_marked_without_a_model(spark):
    talks = spark.createDataFrame([(1, "positive"), (1, "positive"), (2, " negative"), (3, None)],
                                  "conv_key bigint, customer_sentiment string")
    scores = spark.createDataFrame([], f"pred_id bigint, {GROUPED}, conv_key bigint, "
                                       "logits array<double>")
    models = spark.createDataFrame([], "model_name string, kind string, vec_width int")
    heads = spark.createDataFrame([], "model_name string, param string, shape array<int>, "
                                      "row_idx int, vals array<float>")
    vecs = spark.createDataFrame([], "conv_key bigint, backbone string, vec array<float>, "
                                     "computed_at timestamp")
    rows = fill_missing_labels(talks, talks, scores, models, heads, vecs).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "positive", "label", None), (2, None, "none", None), (3, None, "none", None)]
