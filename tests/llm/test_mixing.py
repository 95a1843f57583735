from collections import defaultdict

import pytest

from tonality.llm.mixing import mix_sources, source_targets, take_copies


def plain_targets(sizes):
    """Share by weight, then share the excess of limited sources again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    limited, total = {}, sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in limited]
        level = (total - sum(limited.values())) / sum(weights[n] for n in open_) if open_ else 0
        above = {n: 3 * sizes[n] for n in open_ if level * weights[n] >= 3 * sizes[n]}
        if not above:
            return limited | {n: level * weights[n] for n in open_}
        limited |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 5, None: 100, "é": 0}, {"x": 7},
                                   {"a": 0, "b": 0}, {"a": 1, "b": 1, "c": 1, "d": 90}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert found == pytest.approx(plain_targets(sizes))


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "b"), (None, "some words", "c"), (None, "more", "c"),
             (17, "one more row", "c"), (17, "one more row", "c")]
    return spark.createDataFrame([(*row, "x") for row in rows],
                                 "doc_id long, text string, source string, copies string")


def test_mix_comes_near_its_targets(sources):
    rows = mix_sources(sources).collect()
    assert len(rows) == sources.count()
    taken, largest = defaultdict(int), defaultdict(int)
    for row in rows:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row.size)
    assert all(abs(taken[row.source] - row.target) <= largest[row.source] for row in rows)


def test_same_mix_in_any_partitioning(sources):
    def found(frame):
        return sorted((r.doc_id or -1, r.source or "", r.size, r.copies)
                      for r in mix_sources(frame).collect())

    assert found(sources) == found(sources.repartition(7, "text"))


def test_copies_keep_all_columns(sources):
    copies = take_copies(sources)
    assert copies.columns == sources.columns
    assert copies.count() == sum(r.copies for r in mix_sources(sources).collect())


def test_no_rows(sources):
    assert mix_sources(sources.where("false")).count() == 0
