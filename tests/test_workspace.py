import os

from tonality.operators.sampling import stratified_split
from tonality.sources.workspace import (discard, materialize, new_folder, temporary_copies,
                                        workspace_root)


def test_only_own_copies_are_deleted(spark):
    mine = materialize(spark.range(3), "copy")
    path = new_folder(spark, "kept")
    spark.range(3).write.parquet(path)
    discard(spark.read.parquet(path))
    folder = os.path.dirname(mine.inputFiles()[0]).removeprefix("file://")
    assert os.path.exists(folder)
    discard(mine)
    assert os.path.exists(path.removeprefix("file:")) and not os.path.exists(folder)


def test_copies_of_a_job_go_when_its_result_is_written(spark):
    def folders():
        return set(os.listdir(workspace_root(spark).removeprefix("file:")))
    earlier = materialize(spark.range(3), "earlier")
    rows = spark.range(100).selectExpr("id AS conv_key", "'neutral' AS customer_sentiment")
    out, before = new_folder(spark, "split"), folders()
    with temporary_copies(spark):
        stratified_split(rows, seed=1).write.parquet(out)
        assert len(folders() - before) > 1
    assert folders() - before == {os.path.basename(out)}
    assert spark.read.parquet(out).count() == 100 and earlier.count() == 3
