import numpy as np
from pyspark.sql import functions as F

from tonality.llm import lattice_dedup
from tonality.llm.components import join_items
from tonality.llm.lattice_dedup import (grouped_entries, lattice_cells, lattice_neighbours,
                                        near_duplicate_vectors, nearest_lattice_point)


def test_decoding_finds_the_nearest_point():
    points = np.random.default_rng(0).normal(scale=2, size=(500, 8))
    found = nearest_lattice_point(points)
    others = found[:, None] + lattice_neighbours()
    distance = ((points - found) ** 2).sum(-1)
    assert (distance[:, None] <= ((points[:, None] - others) ** 2).sum(-1) + 1e-9).all()
    assert (distance <= 1 + 1e-9).all()
    assert np.allclose((lattice_neighbours() ** 2).sum(-1), 2) and len(lattice_neighbours()) == 240


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "TILE", 20)
    random = np.random.default_rng(3)
    base = random.normal(size=(80, 32))
    near = np.concatenate([base[:10].repeat(6, axis=0) + random.normal(scale=0.1, size=(60, 32)),
                           base[:1].repeat(90, axis=0) + random.normal(scale=0.05, size=(90, 32))])
    vectors = np.concatenate([base, near, base[:5], base[:5], base[5:10] * 3])
    rows = [(i, row.tolist()) for i, row in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] + [1.0] * 31),
           (904, [None] + [1.0] * 31), (905, [float("inf")] + [1.0] * 31), (906, [1.0, 2.0]),
           (907, [2.0, 4.0]), (None, vectors[0].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(unit @ unit.T >= 0.9)
    labels = join_items(np.arange(len(vectors)), a, b)
    links = np.bincount(a[a != b], minlength=len(vectors))
    assert [found[i] for i, _ in rows] == list(zip(links.tolist(), labels.tolist(), strict=True))
    assert [found[i] for i in range(900, 906)] == [(0, i) for i in range(900, 906)]
    assert found[906] == (1, 906) and found[907] == (1, 906) and found[None] == (0, None)


def test_vectors_of_every_length_are_linked_in_the_cell_at_the_origin(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "TILE", 20)
    vectors = []
    for length in (30, 31, 32):
        unit = np.random.default_rng(length).normal(size=(20_000, length))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        vectors += list(unit[lattice_cells(unit, 0, 2, 0.55, 3, 7)[:, 0] == 0][:3])
    assert len(vectors) == 9
    rows = [(i, (vector * scale).tolist()) for i, vector in enumerate(vectors) for scale in (1, 3)]
    rows = [(2 * i + n % 2, vector) for n, (i, vector) in enumerate(rows)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert found == {i: (1, i - i % 2) for i, _ in rows}


def test_groups_stay_small_when_many_vectors_share_cells(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "TILE", 10)
    monkeypatch.setattr(lattice_dedup, "GROUP", 2000)
    hashed = spark.range(400).select(F.col("id").alias("owner"),
                                     F.sequence(F.lit(1), F.lit(12)).cast("array<long>").alias("cells"))
    sizes = grouped_entries(hashed).groupBy("group").agg(F.sum(F.size("entries")).alias("n")).collect()
    assert sum(r.n for r in sizes) == 400 * 12 * 40
    assert max(r.n for r in sizes) < 4 * 2000


def test_recall_close_to_the_limit(spark):
    random = np.random.default_rng(5)
    a = random.normal(size=(400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = random.normal(size=(400, 64))
    side -= (side * a).sum(1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.901 * a + np.sqrt(1 - 0.901 ** 2) * side
    rows = [(i, row.tolist()) for i, row in enumerate(np.concatenate([a, b]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert near_duplicate_vectors(frame).where("n_links > 0").count() >= 0.9 * 800


def test_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(frame).count() == 0
