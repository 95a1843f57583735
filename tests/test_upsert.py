"""Batch upserts: stopping and resuming, re-applying, and uncommitted leftovers give the same
table as one uninterrupted run."""

import datetime as dt

from pyspark.sql import functions as F

from tonality.operators.upsert import _within, apply_batches, read_progress, read_target
from tonality.sources.tables import read_table
from tonality.sources.workspace import new_folder

SCHEMA = "conv_key bigint, text string, ingested_at timestamp"


def _rows(spark):
    day = dt.datetime(2026, 1, 1)
    data = []
    for d in range(10):
        for k in range(6):
            # Keys recur across days with new text; day 3 repeats one row exactly.
            data.append((k + d % 3, f"v{d}-{k}", day + dt.timedelta(days=d, hours=k)))
    data.append(data[20])
    return spark.createDataFrame(data, SCHEMA)


def _table(spark, target):
    return sorted(tuple(r) for r in read_target(spark, target).collect())


def test_resume_and_reapply_match_one_run(spark):
    src = _rows(spark)
    batch = F.to_date("ingested_at")
    whole = new_folder(spark, "upsert-test")
    assert apply_batches(spark, src, whole, batch, "conv_key", "ingested_at",
                         batches_per_commit=2, commits_per_snapshot=2) == 5
    expected = sorted(tuple(r) for r in src.groupBy("conv_key").agg(
        F.max_by(F.struct("conv_key", "text", "ingested_at"), "ingested_at").alias("r"))
        .select("r.*").collect())
    assert _table(spark, whole) == expected

    resumed = new_folder(spark, "upsert-test")
    assert apply_batches(spark, src, resumed, batch, "conv_key", "ingested_at",
                         batches_per_commit=2, commits_per_snapshot=2, max_commits=3) == 3
    version, _, snapshot = read_progress(spark, resumed)
    assert (version, snapshot) == (3, 2)
    # A later commit that wrote its log entry but stopped before its progress row.
    (src.where(F.col("conv_key") == 0).withColumn("text", F.lit("uncommitted"))
     .withColumn("v", F.lit(4)).write.mode("append").partitionBy("v")
     .parquet(f"{resumed}/log"))
    assert all(r[1] != "uncommitted" for r in _table(spark, resumed))
    assert apply_batches(spark, src, resumed, batch, "conv_key", "ingested_at",
                         batches_per_commit=2, commits_per_snapshot=2) == 2
    assert _table(spark, resumed) == expected
    assert apply_batches(spark, src, resumed, batch, "conv_key", "ingested_at",
                         batches_per_commit=2, commits_per_snapshot=2) == 0
    assert _table(spark, resumed) == expected


def test_commits_filter_the_scan(spark, sf01):
    source = read_table(spark, sf01, "support_conversations").withColumn("_batch", F.lit(1))
    batches = [{"low": 1_770_000_000_000_000, "high": 1_771_000_000_000_000}]
    rows = _within(source, "ingested_at", True, batches)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(ingested_at" in pushed and "LessThanOrEqual" in pushed
    assert 0 < rows.count() < source.count()
