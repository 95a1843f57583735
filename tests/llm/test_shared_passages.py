from collections import Counter

import pytest

from tonality.llm.substring_dedup import drop_repeated_passages
from tonality.llm.suffix_dedup import drop_repeated_bytes


def remaining(rows, width, split, join):
    """Plain restatement: each window's smallest document owns it."""
    owner, found = {}, Counter()
    parts = [(i, split((text or "").encode())) for i, text in rows]
    for i, part in parts:
        for at in range(len(part) - width + 1) if i is not None else ():
            window = tuple(part[at:at + width])
            owner[window] = min(owner.get(window, i), i)
    for i, part in parts:
        gone = [False] * len(part)
        for at in range(len(part) - width + 1) if i is not None else ():
            if owner[tuple(part[at:at + width])] < i:
                gone[at:at + width] = [True] * width
        runs = sum(now and not before for now, before in zip(gone, [False, *gone], strict=False))
        found[i, join(x for x, y in zip(part, gone, strict=True) if not y), len(part), sum(gone),
              runs] += 1
    return found


#: One block for all rows, then many small ones without and with crowded minimisers.
BLOCKS = [{}, {"block_bytes": 4000}, {"block_bytes": 4000, "crowd": 2}, {"piece_bytes": 700}]


@pytest.mark.parametrize("blocks", BLOCKS)
@pytest.mark.parametrize("width", [50, 20])
def test_passages_of_words(docs, texts, width, blocks):
    rows = drop_repeated_passages(docs, width=width, **blocks).collect()
    found = Counter((r.doc_id, r.kept_text.encode(), r.n_words, r.n_removed, r.n_passages)
                    for r in rows)
    assert found == remaining(texts, width, bytes.split, b" ".join)


@pytest.mark.parametrize("blocks", BLOCKS)
def test_strings_of_bytes(docs, texts, blocks):
    rows = drop_repeated_bytes(docs, **blocks).collect()
    found = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows)
    assert found == remaining(texts, 50, list, bytes)


def test_no_rows(no_docs):
    assert drop_repeated_passages(no_docs).count() == 0
    assert drop_repeated_bytes(no_docs).count() == 0


def test_rows_without_an_id_need_no_group(spark):
    docs = spark.range(0, 100_000, 1, 8).selectExpr(
        "cast(null as long) as doc_id", "repeat(' the same words', 20) as text")
    for found in (drop_repeated_passages(docs), drop_repeated_bytes(docs)):
        assert found.where("doc_id is null and n_removed = 0").count() == 100_000
        sizes = [len(part) for part in found.select("n_removed").rdd.glom().collect()]
        assert max(sizes) <= 100_000 // 8
