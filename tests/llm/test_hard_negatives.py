import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonality.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, anchor string"


def expected(rows, is_anchor):
    """Plain restatement over all pairs; ``rows`` repeat no id."""
    items = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
             if i is not None and label is not None and vector is not None
             and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, vector) in items.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, of)
                        for i, (of, other) in items.items()
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [each for each in scored if each[2] == label][:5]:
            inside = [each for each in scored
                      if each[2] != label and 50 * -score <= 100 * -each[0] <= 95 * -score][:3]
            for rank, (other, negative, _) in enumerate(inside, 1):
                found.add((anchor, positive, rank, negative, -score, -other))
    return found


@pytest.mark.parametrize("blocks", [{}, {"item_block": 40, "anchor_block": 7}])
def test_matches_all_pairs(spark, blocks):
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    rows = [(i, int(random.integers(4)),
             (centres[i % 6] + random.normal(scale=0.4, size=8)).round(1).tolist())
            for i in range(400)]
    rows += [(400 + i, i % 3, rows[5][2]) for i in range(60)]
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] + rows[0][2][1:]),
             (503, 1, [math.nan] * 8), (504, 1, [math.inf] * 8), (505, 1, [0.0] * 8), (506, 2, []),
             (507, 1, [1.0, 2.0]), (510, 1, [2.0, 1.0]), (508, 2, [1.0, 1.0]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*row, "a", None) for row in rows], SCHEMA)
    result = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, **blocks)
    found = [tuple(row) for row in result.collect()]
    wanted = expected(rows, lambda i: i % 5 == 0)
    assert len(wanted) > 300 and len(found) == len(wanted) and set(found) == wanted


def test_repeated_and_missing_rows(spark):
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.0]), (3, 1, [0.9, 0.0]), (3, 1, [0.9, 0.0]),
            (1, 0, [1.0, 0.0]), (4, 2, [0.9, 0.0]), (4, 1, [0.8, 0.0]), (5, 1, [1e300, 0.0])]
    table = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.positive_id, r.negative_id, r.negative_score) for r in found] == [
        (2, 3, 230 * 256), (2, 4, 204 * 256)]
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
