from pyspark.sql import functions as F

from tonality.plans import evaluation


def test_errors_of_one_model_are_ranked_in_parts(spark, monkeypatch):
    rows = spark.range(3000).select(
        F.lit(None).cast("long").alias("bench_run_id"), F.lit("m").alias("model_name"),
        F.col("id").alias("pred_id"), F.col("id").cast("string").alias("conv_key"),
        F.lit(0).alias("prediction"), F.lit(1).alias("label"), F.array(
            F.when(F.col("id") % 2 == 0, 50.0).otherwise(F.col("id") / 3000), F.lit(0.0)).alias("logits"))
    monkeypatch.setattr(evaluation.ev, "evaluation_rows", lambda *_: rows)
    test = rows.select("conv_key", F.lit("negative").alias("customer_sentiment"),
                       F.lit("a").alias("issue_area"), F.lit("b").alias("conversation"))
    monkeypatch.setattr(evaluation.corpus, "drop_exact_repeats", lambda table: table)
    found = evaluation.confident_errors(rows, test)
    ranks = [r.pred_id for r in found.orderBy("error_rank").collect()]
    assert ranks == [*range(0, 3000, 2), *range(2999, 0, -2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(group" in plan and "_bucket" in plan
