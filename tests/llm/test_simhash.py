import numpy as np
import xxhash

from tonality.llm.components import connected_components, join_items
from tonality.llm.simhash import fingerprints, join_tries, keep_first_of_group, near_duplicates


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints):
    """Smallest id that each row reaches over pairs of prints with 3 or fewer differing bits."""
    ids = [i for i, _ in prints]
    values = np.array([p for _, p in prints], np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    labels = join_items(np.arange(len(ids)), a, b)
    return [min((ids[k] for k in np.flatnonzero(labels == own) if ids[k] is not None), default=None)
            for own in labels]


def test_fingerprints(docs, texts):
    found = [(r.doc_id or -1, r.fingerprint % 2**64) for r in fingerprints(docs).collect()]
    assert sorted(found) == sorted((i or -1, plain_print(text)) for i, text in texts)


def test_groups_of_documents(docs, texts):
    prints = [(i, plain_print(text)) for i, text in texts]
    rows = near_duplicates(fingerprints(docs)).collect()
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in rows)
    assert found == sorted((i or -1, c or -1) for (i, _), c in
                           zip(prints, groups(prints), strict=True))


def test_chains_and_dense_groups(spark):
    random = np.random.default_rng(1)
    prints = random.integers(0, 2**63, 150).tolist()
    for value in prints[:20]:
        for _ in range(15):
            for bit in random.integers(0, 64, random.integers(1, 5)).tolist():
                value ^= 1 << bit
            prints.append(value)
    prints += [prints[0] ^ sum(1 << b for b in range(64) if n >> (b % 6) & 1 and b < 6)
               for n in range(64)]
    rows = list(enumerate(prints))
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in rows]
    found = near_duplicates(spark.createDataFrame(signed, "doc_id long, fingerprint long")).collect()
    assert [r.component_id for r in sorted(found)] == groups(rows)


def test_trie_join_respects_the_budget():
    values = np.array([0, 0b111, 0b1111 << 8], np.uint64)
    assert join_tries(values, 16, 3).tolist() == [0, 0, 2]
    assert join_tries(values, 16, 2).tolist() == [0, 1, 2]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 300)}
    assert {r.node: r.component for r in found if r.node != r.component} == want


def test_one_document_of_each_group_stays(docs, texts):
    kept = keep_first_of_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 not in ids and 9 not in ids and ids.count(3) == 1 and {2, 4, 7, 12} <= set(ids)
    assert ids.count(None) == 0 and ids.count(8) == 1


def test_rows_that_share_an_id_are_judged_apart(spark):
    a, b, c = (" ".join(f"{word}{i}" for i in range(80)) for word in ("river", "stone", "table"))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (None, a)]
    kept = keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == [(-1, c), (1, a), (2, b)]


def test_columns_named_like_those_of_the_work_stay(spark):
    rows = [(1, "one two three", "x", 7), (2, "one two three", "y", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, _row int")
    assert [tuple(row) for row in keep_first_of_group(docs).collect()] == rows[:1]


def test_no_rows(no_docs):
    assert near_duplicates(fingerprints(no_docs)).count() == 0
