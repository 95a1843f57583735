from pyspark.sql import functions as F

from tonality.operators.ranking import key_order_rank, key_range_bucket


def test_outlying_keys_leave_buckets_even(spark):
    keys = spark.range(10_000).select(F.when(F.col("id") == 0, F.lit(2**50)).otherwise(
        F.col("id")).alias("k"))
    sizes = [r["count"] for r in keys.groupBy(key_range_bucket(keys, "k")).count().collect()]
    assert len(sizes) >= 50 and max(sizes) <= 2 * 10_000 / 64
    ranked = [r.k for r in key_order_rank(keys, ["k"]).orderBy("rank").collect()]
    assert ranked == [*range(1, 10_000), 2**50]


def test_equal_keys_and_no_rows(spark):
    same = spark.range(10).select(F.lit(5).alias("k"), "id")
    assert sorted(r.rank for r in key_order_rank(same, ["k", "id"]).collect()) == list(range(10))
    assert key_order_rank(same.where("false"), ["k", "id"]).count() == 0
