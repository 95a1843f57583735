"""Physical-plan properties that keep jobs cheap on large corpora: pruned scans, pushed
filters, JVM-side column functions and no single-task stages over corpus rows."""

import re

import pytest

from tonality.operators import analysis
from tonality.plans import sampling as sampling_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:,|$| )", plan, re.M)


def test_label_only_job_reads_no_text(spark, sf01):
    plan = _plan(sampling_jobs.class_weights_job(spark, sf01))
    schemas = _read_schemas(plan)
    assert schemas and all("conversation" not in s for s in schemas)
    assert "In(customer_sentiment" in plan, "the label filter should reach the Parquet scan"


@pytest.mark.parametrize("job", [sampling_jobs.stratified_split_job,
                                 sampling_jobs.weighted_sample_job,
                                 sampling_jobs.shuffle_epochs_job],
                         ids=lambda f: f.__name__)
def test_ranks_use_no_single_task_stage(spark, sf01, job):
    assert "SinglePartition" not in _plan(job(spark, sf01))


def test_fingerprint_table_carries_no_text(spark):
    df = spark.createDataFrame([(1, 0, "Some text"), (1, 0, "Some text"), (2, 1, None)],
                               "conv_key bigint, label int, conversation string")
    fps = analysis.text_fingerprints(df)
    assert fps.columns == ["conv_key", "label", "_f1", "_f2", "_empty"]
    rows = {r.conv_key: r for r in fps.collect()}
    assert len(rows) == 2 and rows[2]._empty and not rows[1]._empty
    same = spark.createDataFrame([(3, 0, "  SOME text!")], "conv_key bigint, label int, conversation string")
    other = analysis.text_fingerprints(same).first()
    assert (other._f1, other._f2) == (rows[1]._f1, rows[1]._f2)
