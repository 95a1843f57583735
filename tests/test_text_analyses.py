"""Label conflicts and corpus leakage on small tables with known answers, through both the
broadcast and the shuffled lookup of candidate texts."""

import pytest

from tonality.operators import analysis

ROWS = [  # conv_key, label, conversation
    (1, 0, "Great, thanks!"),
    (1, 0, "Great, thanks!"),          # exact repeat of key 1: counts once
    (2, 2, "great thanks"),            # same cleaned text, other label
    (3, 1, "  GREAT\tthanks  "),       # same cleaned text, third label
    (4, 1, "Where is my order?"),
    (5, 1, "where is my order"),       # same text, same label: no conflict
    (6, 0, None),                      # null text is ignored
    (7, 2, "!!! 123"),                 # cleans to empty: ignored
    (8, 1, "..."),                     # cleans to empty: ignored
    (9, 2, "Late delivery"),
    (10, 0, "late delivery"),
]
TEST = [  # conv_key, label, conversation
    (100, 1, "LATE delivery."),
    (100, 1, "LATE delivery."),        # exact repeat
    (101, None, "great thanks"),       # unlabelled test row still counts as a test row
    (102, 0, "nothing in common"),
    (103, 2, "???"),                   # cleans to empty: ignored
]
SCHEMA = "conv_key bigint, label int, conversation string"


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_label_conflicts(spark, broadcast_rows):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = analysis.label_conflicts(df, broadcast_rows=broadcast_rows)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("great thanks", 3, 1, 1, 1, 1), ("late delivery", 2, 1, 0, 1, 9)]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_split_leakage(spark, broadcast_rows):
    train = spark.createDataFrame(ROWS, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    out = analysis.split_leakage(train, test, broadcast_rows=broadcast_rows)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("great thanks", 3, 1, 3), ("late delivery", 2, 1, 3)]
