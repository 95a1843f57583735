"""Near-duplicate embeddings by hashing to E8 lattice cells and checking the cosine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import run_starts
from tonality.llm.components import connected_components, join_items
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize, ship_package

#: Vectors of a cell that one task compares with each other; larger cells are cut into tiles.
TILE = 2048
#: Tiles on each side of a block, whose pairs of tiles go to one group, so vectors travel less often.
BLOCK = 4
#: Cell entries per group of rows handed to a worker, about.
GROUP = 50_000
#: Pairs of one tile that are checked at once.
BAND = 256


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each 8-dimensional point: the nearer of those in D8 (whole
    numbers with an even sum) and in D8 moved by one half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(-1) <= ((points - half) ** 2).sum(-1)
    return np.where(nearer[..., None], whole, half)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    gap = points - rounded
    worst = np.abs(gap).argmax(-1)[..., None]
    odd = (rounded.sum(-1) % 2 != 0)[..., None]
    step = np.where(np.take_along_axis(gap, worst, -1) >= 0, 1, -1) * odd
    np.put_along_axis(rounded, worst, np.take_along_axis(rounded, worst, -1) + step, -1)
    return rounded


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to those around it."""
    pairs = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            pairs.append(np.eye(8)[i] * a + np.eye(8)[j] * b)
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array([*pairs, *halves])


def lattice_cells(unit: np.ndarray, table: int, parts: int, spread: float, probes: int,
                  seed: int) -> np.ndarray:
    """Cell codes of unit vectors in one table: the own cell, then the ``probes`` nearest others.

    ``parts`` random projections to 8 dimensions are decoded to E8; a neighbouring cell differs in
    one of them. The codes depend on seed, table and dimension alone.
    """
    random = np.random.default_rng([seed, table, unit.shape[1]])
    projection = random.normal(scale=spread, size=(unit.shape[1], parts * 8))
    factors = random.integers(1, 1 << 63, size=(parts, 8)).astype(np.uint64)
    points = (unit @ projection).reshape(len(unit), parts, 8)
    cells = nearest_lattice_point(points)
    own = ((2 * cells).astype(np.int64).astype(np.uint64) * factors).sum((1, 2), dtype=np.uint64)
    moves = lattice_neighbours()
    nearness = ((points - cells) @ moves.T).reshape(len(unit), -1)
    best = np.argpartition(-nearness, probes, axis=1)[:, :probes]
    shifts = (((2 * moves).astype(np.int64).astype(np.uint64)[None] * factors[:, None])
              .sum(-1, dtype=np.uint64)).reshape(-1)
    codes = np.concatenate([own[:, None], own[:, None] + shifts[best]], axis=1)
    return codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(table)


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding", least_cosine: float = 0.9,
                           tables: int = 12, parts: int = 2, spread: float = 0.55,
                           probes: int = 3, seed: int = 7) -> DataFrame:
    """Links vectors with a cosine of at least ``least_cosine`` and groups them by their links.

    Each vector enters its own cell and ``probes`` neighbouring ones in each of ``tables`` tables;
    vectors that meet in a cell are linked if their cosine, in double precision, is high enough.
    Equal vectors are hashed once. A pair is counted in the first cell where it meets, so counts
    need no list of pairs. With these settings about 97% of the pairs at a cosine of just 0.9 meet,
    and nearly all pairs above 0.93.

    Returns one row per input row: vec_id, n_links (other rows linked directly) and component_id,
    the smallest id in the group. A vector that is null, empty or zero, or has a null or
    non-finite component, links with nothing, and so do vectors of different lengths with each
    other. Rows without an id are left out of all links and keep a null component. Equal vectors may
    share an id; different vectors need different ones, as the links found for an id count for all
    its vectors.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("vec_id").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) != float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = materialize(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    distinct = materialize(
        rows.where("vector is not null").groupBy("vector").agg(
            F.min("vec_id").alias("owner"), F.count("*").alias("copies")), "vectors")

    def hash_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in range(0, batch.num_rows, 1024):
                yield from _hashed(batch.slice(some, 1024), tables, parts, spread, probes, seed)

    hashed = materialize(distinct.mapInArrow(
        hash_cells, "owner long, copies long, cells array<long>, unit binary"), "cells")
    grouped = grouped_entries(hashed)

    def compare(table: pa.Table) -> pa.Table:
        return _compared(table, least_cosine)

    found = materialize(grouped.join(hashed, "owner").groupBy("group").applyInArrow(
        compare, "owner long, links long, near long"), "links")
    counts = found.groupBy("owner").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("near is not null").select(
        F.col("owner").alias("a"), F.col("near").alias("b")))
    named = materialize(
        distinct.join(counts, "owner", "left")
        .join(groups.withColumnRenamed("node", "owner"), "owner", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "owner").alias("component_id")), "components")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def grouped_entries(hashed: DataFrame) -> DataFrame:
    """Deals the cells that vectors share out to groups, as owner, group and entries.

    An entry is a vector in a pair of tiles of a cell. A vector of a large cell has one for each
    tile, so the number of groups follows that of the entries; a group then stays near ``GROUP``
    of them, however many vectors meet in one cell.
    """
    entries = hashed.select("owner", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = materialize(entries.groupBy("cell").count().where("count > 1").select(
        "cell", "count", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "cells")
    n_entries = sizes.agg(F.sum(F.col("count") * F.col("tiles"))).first()[0] or 0
    tiled = entries.join(sizes.drop("count"), "cell").withColumn(
        "part", F.pmod(F.xxhash64("owner"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select("owner", F.struct(
        "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part").alias("entry"))
    block = [F.floor(F.col(f"entry.{side}") / BLOCK) for side in ("low", "high")]
    grouped = tiled.withColumn("group", F.pmod(F.xxhash64("entry.cell", *block),
                                               F.lit(n_entries // GROUP + 1)))
    return grouped.groupBy("owner", "group").agg(F.collect_list("entry").alias("entries"))


def _hashed(batch: pa.RecordBatch, tables: int, parts: int, spread: float, probes: int,
            seed: int) -> Iterator[pa.RecordBatch]:
    """Cell codes and unit vectors, for the vectors of each length."""
    column = batch.column("vector")
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        some = batch.take(pa.array(own))
        unit = some.column("vector").flatten().to_numpy().reshape(len(own), length)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
        cells = np.concatenate([lattice_cells(unit, table, parts, spread, probes, seed)
                                for table in range(tables)], axis=1)
        offsets = np.arange(len(own) + 1, dtype=np.int32) * cells.shape[1]
        yield pa.RecordBatch.from_arrays([
            some.column("owner"), some.column("copies"),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.reshape(-1).view("i8"))),
            pa.array([row.tobytes() for row in unit], pa.binary())],
            names=["owner", "copies", "cells", "unit"])


def _compared(table: pa.Table, least_cosine: float) -> pa.Table:
    """Links found in a group of cells: per vector the linked rows counted here, and one vector
    of its group. Vectors of different lengths can meet in a cell, and each length is compared
    apart."""
    table = table.combine_chunks()
    owners = table.column("owner").to_numpy()
    copies = table.column("copies").to_numpy()
    cells = table.column("cells").combine_chunks().flatten().to_numpy().reshape(len(owners), -1)
    unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64)
    lengths = np.fromiter(map(len, table.column("unit").to_pylist()), np.int64) // 8
    starts = np.cumsum(lengths) - lengths
    lists = table.column("entries").combine_chunks()
    rows = np.repeat(np.arange(len(owners)), np.diff(lists.offsets.to_numpy()))
    cell, low, high, part = (lists.flatten().field(i).to_numpy() for i in range(4))
    order = np.lexsort((part, lengths[rows], high, low, cell))
    rows, cell, low, high, part = (each[order] for each in (rows, cell, low, high, part))
    heads = np.flatnonzero(run_starts(cell) | run_starts(low) | run_starts(high)
                           | run_starts(lengths[rows]))
    ends = np.append(heads[1:], len(rows))
    labels, counts = np.arange(len(owners)), np.zeros(len(owners), np.int64)
    links = []
    for start, end in zip(heads.tolist(), ends.tolist(), strict=True):
        if end - start < 2:
            continue
        own = rows[start:end]
        vectors = unit[starts[own][:, None] + np.arange(lengths[own[0]])]
        across = low[start] != high[start]
        side = part[start:end] if across else None
        for band in range(0, len(own), BAND):
            a, b = np.nonzero(vectors[band:band + BAND] @ vectors.T >= least_cosine)
            a += band
            ahead = a < b
            a, b = a[ahead], b[ahead]
            if across:
                apart = side[a] != side[b]
                a, b = a[apart], b[apart]
            if len(a):
                a, b = own[a], own[b]
                a, b = (np.where(owners[a] < owners[b], *each) for each in ((a, b), (b, a)))
                first = _meet_first(cells, a, b, cell[start])
                a, b = a[first], b[first]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                links.append((a, b))
    if links:
        labels = join_items(labels, *(np.concatenate(each) for each in zip(*links, strict=True)))
    hit = np.flatnonzero(counts)
    return pa.table({"owner": owners[hit], "links": counts[hit], "near": owners[labels[hit]]})


def _meet_first(cells: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    """Marks the pairs whose first common cell, in the order of the smaller id's, is ``cell``."""
    open_ = np.arange(len(left))
    first = np.zeros(len(left), bool)
    for column in range(cells.shape[1]):
        code = cells[left[open_], column]
        common = (cells[right[open_]] == code[:, None]).any(axis=1)
        first[open_[common]] = code[common] == cell
        open_ = open_[~common]
        if not len(open_):
            break
    return first


def embedding_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    groups = near_duplicate_vectors(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
