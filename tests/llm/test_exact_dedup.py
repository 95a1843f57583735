import hashlib
from collections import Counter

import pytest

from tonality.llm.exact_dedup import drop_equal_texts, exact_dedup_job, group_equal_texts
from tonality.sources.workspace import new_folder


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def expected(rows):
    """Per row: id, the largest id with an equal text, and the number of rows with it."""
    groups: dict[bytes, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    found = Counter()
    for doc_id, text in rows:
        ids = groups[lowered(text)]
        found[doc_id, max((i for i in ids if i is not None), default=None), len(ids)] += 1
    return found, len(groups)


@pytest.mark.parametrize("slots", [1 << 15, 1 << 27])
def test_groups_match_a_plain_comparison(spark, texts, slots):
    rows = [*texts, (30, "Ä b C"), (31, "ä b c"), (32, "Ä B c"), (33, "x" * 80 + "a"),
            (34, "x" * 80 + "b"), (35, "X" * 80 + "A"), (36, "a" * 2_000_000),
            *((i, "Same text") for i in range(100, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = group_equal_texts(docs, slots=slots).collect()
    found, n_groups = expected(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in result) == found
    kept = [r for r in result if r.kept]
    assert len(kept) == n_groups and all(r.doc_id == r.keep_id for r in kept)


def test_kept_rows_have_all_their_columns(docs, no_docs, texts):
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted({lowered(t) for _, t in texts})
    assert drop_equal_texts(no_docs).count() == 0


def test_job_adds_digests(spark, docs, texts):
    root = new_folder(spark, "test-documents")
    docs.write.parquet(f"{root}/documents.parquet")
    result = exact_dedup_job(spark, root)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter((r.doc_id, r.text_sha256) for r in result.collect()) == Counter(
        (i, hashlib.sha256(lowered(t)).hexdigest()) for i, t in texts)
