"""Scoring jobs that run models inside Python workers, batch by batch, and time each batch.

Model weights travel as one broadcast, so each worker deserialises them once and reuses them
for every task. Rows are hash-partitioned by batch number and sorted, so a batch never spans
two tasks; a batch split across two Arrow chunks is held back and scored whole."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators.vectors import Head
from tonality.sources.workspace import ship_package

SCORE_SCHEMA = ("model_name string, conv_key bigint, batch_no int, logits array<double>, "
                "prediction int, batch_seconds double, batch_rows int")


def head_arrays(head: Head) -> dict:
    """A head as float64 NumPy arrays, the form shipped to workers."""
    out = {"out_w": np.asarray(head.out_w, dtype=np.float64),
           "out_b": np.asarray(head.out_b, dtype=np.float64)}
    if head.dense_w is not None:
        out["dense_w"] = np.asarray(head.dense_w, dtype=np.float64)
        out["dense_b"] = np.asarray(head.dense_b, dtype=np.float64)
    return out


def head_forward(arrays: dict, x: np.ndarray) -> np.ndarray:
    """Logits of a batch of vectors: ``x W^T + b``, after a tanh layer for scratch heads."""
    if "dense_w" in arrays:
        x = np.tanh(x @ arrays["dense_w"].T + arrays["dense_b"])
    return x @ arrays["out_w"].T + arrays["out_b"]


def _batches(chunks: Iterator[pd.DataFrame], batch_col: str) -> Iterator[pd.DataFrame]:
    """Whole batches from sorted chunks, joining a batch that straddles two chunks."""
    held = None
    for pdf in chunks:
        if held is not None:
            pdf = pd.concat([held, pdf], ignore_index=True)
            held = None
        if pdf.empty:
            continue
        last = pdf[batch_col].iloc[-1]
        tail = pdf[batch_col] == last
        held = pdf[tail]
        done = pdf[~tail]
        for _, grp in done.groupby(batch_col, sort=True):
            yield grp
    if held is not None and not held.empty:
        yield held


def score_vector_batches(spark: SparkSession, rows: DataFrame, heads: Sequence[Head],
                         key_col: str = "conv_key", vec_col: str = "vec",
                         batch_col: str = "batch_no") -> DataFrame:
    """Scores each batch of vectors with every head, timing each (batch, model) pass.
    ``rows``: key, batch number and vector. Output follows ``SCORE_SCHEMA``."""
    ship_package(spark)
    models = {h.name: head_arrays(h) for h in heads}
    shared = spark.sparkContext.broadcast(models)

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = shared.value
        for grp in _batches(chunks, batch_col):
            x = np.stack([np.asarray(v, dtype=np.float64) for v in grp[vec_col]])
            keys = grp[key_col].to_numpy()
            b = int(grp[batch_col].iloc[0])
            out = []
            for name, arrays in loaded.items():
                t0 = time.perf_counter()
                z = head_forward(arrays, x)
                pred = z.argmax(axis=1)
                secs = time.perf_counter() - t0
                out.append(pd.DataFrame({
                    "model_name": name, "conv_key": keys, "batch_no": b,
                    "logits": list(z), "prediction": pred.astype("int32"),
                    "batch_seconds": secs, "batch_rows": len(keys)}))
            yield pd.concat(out, ignore_index=True)

    ordered = (rows.select(key_col, batch_col, vec_col)
               .repartition(batch_col).sortWithinPartitions(batch_col, key_col))
    return ordered.mapInPandas(run, SCORE_SCHEMA)


def batch_timings(scores: DataFrame, run_id: int) -> DataFrame:
    """One timing row per (model, batch) with the rows actually scored."""
    return (scores.groupBy("model_name", "batch_no")
            .agg(F.max("batch_rows").alias("n_rows"), F.max("batch_seconds").alias("seconds"))
            .select(F.lit(run_id).cast("bigint").alias("bench_run_id"), "model_name",
                    "batch_no", "n_rows", "seconds", F.lit(False).alias("is_warmup"),
                    F.current_timestamp().alias("measured_at")))
