"""Hard negatives: items of another label that score a little below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.sources.workspace import materialize, ship_package

#: Anchors whose scores are held at once.
BAND = 256
#: Squared length of the longest whole-number vector; scores then fit double precision exactly.
LONGEST = float(1 << 50)
_NONE = np.iinfo(np.int64).min


def mine_hard_negatives(items: DataFrame, is_anchor: Column, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding",
                        n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256, item_block: int = 4096,
                        anchor_block: int = 8192) -> DataFrame:
    """For each anchor and positive, the best items of other labels in a window below the positive.

    A component x counts as floor(scale * x); a score is the inner product with the anchor. Higher
    scores come first, then smaller ids. An anchor's positives are its first ``n_positives`` other
    items with its label. Each gives a window from ``low`` to ``high`` percent of its score, whose
    first ``n_negatives`` items of other labels are returned: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Blocks of about ``anchor_block`` anchors meet blocks of ``item_block`` items and pass on only what can be among the first of a
    window. These scores are shuffled by anchor and sorted within partitions by descending score
    and id. A reader then opens a window at each positive and hands out negatives as they pass, so
    it never holds an anchor's items.

    Items without an id or label, and those whose vector is null or has a null or non-finite
    component or a squared whole-number length of 2**50 or more, take no part. Of items that repeat
    an id, the one with the smallest label and vector counts. Vectors of different lengths are not
    compared. ``is_anchor`` is a condition on the columns of ``items``.
    """
    ship_package(items.sparkSession)
    rows = materialize(_usable_items(items, is_anchor, id_column, label_column, vector_column,
                                     scale), "vectors")
    anchors = rows.where("anchor").select("id", "label", "vector")
    n_anchor_blocks = anchors.count() // anchor_block + 1
    n_item_blocks = rows.count() // item_block + 1

    def meet(asked: DataFrame, search) -> DataFrame:
        """Runs ``search`` on every pair of a block of anchors and a block of items."""
        asked = asked.withColumn("anchor_block", _block("id", n_anchor_blocks)).withColumn(
            "item_block", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
        offered = rows.select(*(F.col(name).alias(name) for name in ("id", "label", "vector")))
        offered = offered.withColumn(
            "item_block", _block("id", n_item_blocks)).withColumn(
            "anchor_block", F.explode(F.sequence(F.lit(0), F.lit(n_anchor_blocks - 1))))
        keys = ["anchor_block", "item_block"]
        return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
            search, "anchor_id long, score long, id long")

    def find_positives(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return _best(asked, offered, n_positives, None)

    def find_negatives(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return _best(asked, offered, n_negatives, (low, high))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = materialize(meet(anchors, find_positives).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= n_positives).drop("place"),
        "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set("score").alias("positive_scores"))
    negatives = meet(anchors.join(scores, "id"), find_negatives)

    def hand_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _windows(batches, n_negatives, low, high)

    events = positives.withColumn("negative", F.lit(False)).unionByName(
        negatives.withColumn("negative", F.lit(True)))
    return (events.select("anchor_id", (-F.col("score")).alias("descending"), "negative", "id")
            .repartition("anchor_id")
            .sortWithinPartitions("anchor_id", "descending", "negative", "id")
            .mapInArrow(hand_out, "anchor_id long, positive_id long, rank int, negative_id long, "
                                  "positive_score long, negative_score long"))


def _block(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks)).cast("int")


def _usable_items(items: DataFrame, is_anchor: Column, id_column: str, label_column: str,
                  vector_column: str, scale: int) -> DataFrame:
    """One row per id with label, vector (whole numbers, as doubles) and anchor."""
    rows = items.select(F.col(id_column).cast("long").alias("id"),
                        F.col(label_column).alias("label"),
                        F.col(vector_column).cast("array<double>").alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return rows.where(length < LONGEST).groupBy("id").agg(
        F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")


def _best(asked: pa.Table, offered: pa.Table, n: int, window: tuple[int, int] | None) -> pa.Table:
    """The first ``n`` other items with each anchor's label, or with another label in the window of
    each of its positive scores."""
    found = [np.zeros((3, 0), np.int64)]
    if asked.num_rows and offered.num_rows:
        asked, offered = (table.sort_by("id") for table in (asked, offered))
        labels = pa.concat_arrays([*asked.column("label").chunks, *offered.column("label").chunks])
        codes = labels.dictionary_encode().indices.to_numpy()
        found += [_best_of_length(*each, n, window) for each in
                  _by_length(asked, codes[:asked.num_rows], offered, codes[asked.num_rows:])]
    anchor, score, item = np.concatenate(found, axis=1)
    return pa.table({"anchor_id": anchor, "score": score, "id": item})


def _by_length(asked: pa.Table, asked_labels: np.ndarray, offered: pa.Table,
               offered_labels: np.ndarray) -> Iterator[tuple]:
    """Anchors and items with vectors of one length: ids, labels and vectors, and the anchors'
    positive scores."""
    sizes = [np.fromiter(map(len, table.column("vector")), np.int64) for table in (asked, offered)]
    for size in np.intersect1d(*sizes).tolist():
        sides = []
        for table, labels, lengths in ((asked, asked_labels, sizes[0]),
                                       (offered, offered_labels, sizes[1])):
            own = np.flatnonzero(lengths == size)
            some = table.take(pa.array(own))
            vectors = some.column("vector").combine_chunks().flatten().to_numpy()
            sides += [some.column("id").to_numpy(), labels[own], vectors.reshape(len(own), size)]
            if table is asked:
                scores = (some.column("positive_scores").to_pylist()
                          if "positive_scores" in some.column_names else None)
        yield (*sides, scores)


def _best_of_length(anchors: np.ndarray, anchor_labels: np.ndarray, asked: np.ndarray,
                    ids: np.ndarray, labels: np.ndarray, offered: np.ndarray,
                    positives: list[list[int]] | None, n: int,
                    window: tuple[int, int] | None) -> np.ndarray:
    """Rows of anchor, score and item. A score and the item's place among the ids, last first, make
    one number, so ties go to smaller ids."""
    found, last = [], len(ids) - 1
    for start in range(0, len(anchors), BAND):
        band = slice(start, start + BAND)
        scores = (asked[band] @ offered.T).astype(np.int64)
        order = scores * len(ids) + (last - np.arange(len(ids)))
        same = anchor_labels[band, None] == labels
        if window is None:
            chosen = _first(np.where(same & (anchors[band, None] != ids), order, _NONE), n)
        else:
            chosen = np.zeros(scores.shape, bool)
            most = max(map(len, positives[band]))
            for place in range(most):
                own = np.array([each[place] if place < len(each) else each[0]
                                for each in positives[band]])[:, None]
                inside = (window[0] * own <= 100 * scores) & (100 * scores <= window[1] * own)
                chosen |= _first(np.where(inside & ~same, order, _NONE), n)
        row, item = np.nonzero(chosen)
        found.append(np.stack([anchors[band][row], scores[row, item], ids[item]]))
    return np.concatenate(found, axis=1)


def _first(order: np.ndarray, n: int) -> np.ndarray:
    """Marks the ``n`` largest numbers of each row, but none of those left out."""
    if order.shape[1] > n:
        least = np.partition(order, -n, axis=1)[:, -n, None]
        return (order >= least) & (order != _NONE)
    return order != _NONE


def _windows(batches: Iterable[pa.RecordBatch], n: int, low: int,
             high: int) -> Iterator[pa.RecordBatch]:
    """Hands negatives to the open windows of their anchor, in the order in which they pass."""
    current, windows = None, []
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(4)]
        found = []
        for anchor, descending, negative, item in zip(*columns, strict=True):
            if anchor != current:
                current, windows = anchor, []
            score = -descending
            if not negative:
                windows.append([item, score, 0])
                continue
            for window in windows:
                positive, best, taken = window
                if taken < n and low * best <= 100 * score <= high * best:
                    window[2] += 1
                    found.append((anchor, positive, window[2], item, best, score))
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                 "negative_score"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays(
            [pa.array(each, kind) for each, kind in
             zip(zip(*found, strict=True) if found else [()] * 6, kinds, strict=True)], names=names)
