"""Side tables and reports of whole jobs on small made-up rows."""

import datetime as dt

import pytest

from tonality.operators.corpus import select_required
from tonality.plans.benchmark import evaluate_models, score_models
from tonality.plans.corpus import encode_labels, validate_labels
from tonality.sources.workspace import new_folder

T0 = dt.datetime(2026, 3, 1)
LABELS = [(1, "neutral", "a"), (2, "NEUTRAL", "b"), (3, None, "c"), (4, "positive", None)]
CORPUS = "conv_key bigint, customer_sentiment string, conversation string"
CATALOG = "model_name string, display_name string, kind string, vec_width int"


def test_rejected_labels_are_kept_and_counted(spark):
    out = new_folder(spark, "test-labels")
    rows = spark.createDataFrame(LABELS, CORPUS)
    assert validate_labels(rows, out).count() == 4
    bad = spark.read.parquet(f"{out}/quarantine").orderBy("conv_key").collect()
    assert [tuple(r) for r in bad] == [(*LABELS[1], "unknown_label"), (*LABELS[2], "null_label")]
    counts = {r.status: r.n_rows for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {"ok": 2, "quarantined": 2}
    assert encode_labels(rows, out).count() == 2
    assert spark.read.parquet(f"{out}/unmapped").first().n_unmapped == 2


def test_missing_required_column(spark):
    with pytest.raises(Exception, match="conv_key"):
        select_required(spark.createDataFrame([(1, "x")], "conv_key bigint, conversation string"))


def test_models_without_rows_or_heads_are_reported(spark):
    out = new_folder(spark, "test-models")
    catalog = spark.createDataFrame([("good", None, "linear", 1), ("silent", None, "linear", 1),
                                     ("half", None, "linear", 1)], CATALOG)
    test = spark.createDataFrame(LABELS, CORPUS)
    predictions = spark.createDataFrame(
        [(1, 7, "good", 1, 0, [0.0, 1.0, 0.0]), (2, 7, "half", 2, 0, [0.0, 1.0, 0.0])],
        "pred_id bigint, bench_run_id bigint, model_name string, conv_key bigint, batch_no int, "
        "logits array<double>")
    timings = spark.createDataFrame([(7, "good", 0, 1, 0.5, False)],
                                    "bench_run_id bigint, model_name string, batch_no int, "
                                    "n_rows int, seconds double, is_warmup boolean")
    assert evaluate_models(spark, predictions, test, timings, catalog, out).count() == 1
    missing = spark.read.parquet(f"{out}/missing_models").collect()
    assert {tuple(r) for r in missing} == {(7, "half"), (None, "half"), (None, "silent")}

    weights = [(name, param, shape, i, [1.0] * (1 if param == "out.weight" else 3))
               for name in ("good", "half", "unlisted")
               for param, shape in (("out.weight", [3, 1]), ("out.bias", [3]))
               for i in range(3 if param == "out.weight" else 1)
               if (name, param) != ("half", "out.bias")]
    heads = spark.createDataFrame(weights, "model_name string, param string, shape array<int>, "
                                           "row_idx int, vals array<float>")
    vectors = spark.createDataFrame([(1, "b", [2.0], T0)], "conv_key bigint, backbone string, "
                                                          "vec array<float>, computed_at timestamp")
    scored = score_models(spark, test, vectors, heads, catalog, out).collect()
    assert [(r.model_name, r.conv_key) for r in scored] == [("good", 1)]
    skipped = {r.model_name: r.problem for r in spark.read.parquet(f"{out}/skipped_models").collect()}
    assert set(skipped) == {"half", "silent", "unlisted"} and "catalogue" in skipped["unlisted"]
