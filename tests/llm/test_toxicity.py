import random

import numpy as np

from tonality.llm.toxicity import (drop_toxic, evidence, fit_severity, score_severity,
                                   text_features, train_severity)


def labelled(spark, n=600):
    """Made-up texts of neutral words; toxic ones hold one to six made-up insults."""
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        words = [f"word{pick.randrange(400)}" for _ in range(pick.randrange(20, 80))]
        toxic = i % 5 == 0
        for _ in range(pick.randrange(1, 7) if toxic else 0):
            words.insert(pick.randrange(len(words)), pick.choice(["Grumf!", "snarkle", "blorgs"]))
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string, severity string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_texts(spark):
    docs, labels = labelled(spark, 1500)
    model = train_severity(docs, labels.where("doc_id < 1000"))
    assert (np.diff(model.thresholds) >= 0).all()
    rows = score_severity(docs, model).where("doc_id >= 1000").collect()
    right = [r.toxic == (r.doc_id % 5 == 0) for r in rows]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.severity <= 2 and r.grade in (0, 1, 2) for r in rows)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == score_severity(docs, model).where("not toxic").count()


def test_more_insults_are_more_severe(spark):
    docs, labels = labelled(spark)
    model = train_severity(docs, labels)
    frame = spark.createDataFrame([(1, "word1 word2"), (2, "word1 word2 snarkle"),
                                   (3, "word1 snarkle grumf blorgs"), (4, None), (5, " ")],
                                  "doc_id long, text string")
    severity = {r.doc_id: r.severity for r in score_severity(frame, model).collect()}
    assert severity[1] < severity[2] < severity[3] and severity[4] == severity[5] == 0


def test_without_labels_every_text_is_clean(docs, spark):
    labels = spark.createDataFrame([(None, 1), (4, None), (99, 1)], "doc_id long, toxic int")
    assert score_severity(docs, train_severity(docs, labels)).where("toxic").count() == 0


def test_one_class_only():
    features = [text_features(b"a b c"), text_features(b"a d")]
    model = fit_severity(features, np.zeros(2, np.int64))
    assert np.isfinite(model.weights).all()
    assert np.isfinite(evidence(features, np.ones(2, bool))).all()


def test_no_rows(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_severity(no_docs, train_severity(no_docs, labels)).count() == 0
