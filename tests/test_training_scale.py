"""What keeps training in bounds: groups of rows, and draws whose hashes are computed once."""

import pandas as pd
from pyspark.sql import functions as F

from tonality.operators import corpus, sampling


def test_draws_are_not_hashed_again_by_filters(spark):
    rows = spark.createDataFrame([(i, 0, i % 3) for i in range(30)], "conv_key long, copy int, label int")
    draws = sampling.weighted_sample(spark, rows, sampling.class_weights(rows), 2)
    plan = draws._jdf.queryExecution().optimizedPlan().toString().splitlines()
    hashed = [line for line in plan if "md5" in line and ", class)" in line]
    assert hashed and not [line for line in hashed if "Filter" in line]
    assert draws.groupBy("epoch").count().orderBy("epoch").collect() == [(0, 30), (1, 30)]


def test_rows_for_slow_steps_keep_several_tasks_per_core(spark):
    rows = spark.range(1000).selectExpr("id % 500 AS conv_key", "'text' AS conversation")
    once = corpus.drop_exact_repeats(corpus.spread_by_key(rows))
    assert once.count() == 500
    tasks = once.select(F.spark_partition_id()).distinct().count()
    assert tasks > 4 * spark.sparkContext.defaultParallelism
