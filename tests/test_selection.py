"""Jobs that train many heads at once: who learns from what, and how good the results are."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tonality.plans import selection
from tonality.sources.tables import read_table
from tonality.sources.workspace import new_folder


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return [read_table(spark, sf01, name) for name in ("conversation_vectors",
                                                       "support_conversations")]


def macro_f1(rows):
    cells = Counter((r.label, r.prediction) for r in rows)
    seen = {c for cell in cells for c in cell}
    return sum(2 * cells[c, c] / sum(n * ((a == c) + (b == c)) for (a, b), n in cells.items())
               for c in seen) / len(seen)


def test_rows_of_a_fold_do_not_change_its_head(spark, tables):
    vecs, train = tables
    first = selection.cross_validate_head(spark, vecs, train, new_folder(spark, "test-folds"))
    logits = {r.conv_key: r.logits for r in first.where("fold = 2").collect()}
    # Some rows of the fold get very different vectors, which leaves all folds as they are dealt.
    vecs = vecs.withColumn("vec", F.when(F.col("conv_key").isin(list(logits)[:20]), F.transform(
        "vec", lambda x: (x * 50).cast("float"))).otherwise(F.col("vec")))
    second = selection.cross_validate_head(spark, vecs, train, new_folder(spark, "test-folds"))
    again = {r.conv_key: r.logits for r in second.where("fold = 2").collect()}
    for key in list(logits)[20:]:
        assert all(abs(a - b) < 1e-9 for a, b in zip(logits[key], again[key], strict=True))
