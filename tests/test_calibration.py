"""Confidence calibration on scored rows with known confidences."""

import math

from tonality.operators import evaluation as ev


def test_confidence_calibration(spark):
    rows = spark.createDataFrame([
        (1, "m", 1, [0.0, 0.0, 0.0]),        # uniform: confidence 1/3, bin 3; tie -> class 0
        (1, "m", 0, [0.0, 0.0, 0.0]),        # same bin, predicted correctly
        (1, "m", 0, [1000.0, 0.0, 0.0]),     # huge logit: confidence exactly 1, last bin
        (1, "m", 2, [2.0, 0.0, 0.0]),        # confidence 1 / (1 + 2 e^-2), bin 7, wrong
        (2, "m", 1, [0.0, 500.0, 499.0]),    # confidence 1 / (1 + e^-1), bin 7, right
    ], "bench_run_id bigint, model_name string, label int, logits array<double>")
    out = ev.confidence_calibration(ev.with_prediction(rows))
    got = {(r.bench_run_id, r.bin): r for r in out.collect()}
    assert sorted(got) == [(1, 3), (1, 7), (1, 9), (2, 7)]
    assert got[(1, 3)].n_rows == 2 and abs(got[(1, 3)].mean_confidence - 1 / 3) < 1e-12
    assert got[(1, 3)].accuracy == 0.5
    assert got[(1, 9)].mean_confidence == 1.0 and got[(1, 9)].gap == 0.0
    c = 1 / (1 + 2 * math.exp(-2))
    assert abs(got[(1, 7)].mean_confidence - c) < 1e-12 and got[(1, 7)].accuracy == 0.0
    assert abs(got[(1, 7)].gap - c) < 1e-12
    assert abs(got[(2, 7)].mean_confidence - 1 / (1 + math.exp(-1))) < 1e-12
