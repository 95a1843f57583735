"""Connected components: of numbered items in one worker, and of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.sources.workspace import discard, materialize


def join_items(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking ``left`` with ``right``; an item's label is the least item it reaches."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches, as (node, component), for links (a, b).

    Nodes are long integers; links have no direction and may repeat. Each pass hangs the
    neighbours of every node on the least of them, first the larger and then the smaller ones,
    which turns components into stars in a number of passes that grows with the logarithm of
    their size. Every pass is written, so a lost executor costs one pass at most and joins with
    the written minima can split a node with very many links. A node with no links, or only with
    itself, has no row.
    """
    links = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both)
        discard(links)
        links = _hang(larger)
        discard(larger)
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hang(links: DataFrame) -> DataFrame:
    """Hang on the least neighbour of each node ``a`` (itself included) its neighbours ``b`` that
    are larger than that neighbour, and the node itself. The result is written."""
    least = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = moved.where("a > b").unionByName(least.select("a", F.col("least").alias("b")))
    moved = materialize(moved.where("a != b").distinct(), "links")
    discard(least)
    return moved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
