"""Near-duplicate documents by SimHash fingerprints, found with a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import text_blocks, utf8
from tonality.llm.components import connected_components, join_items
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize, ship_package

BLOCK_BYTES = 4 << 20
#: Fingerprints whose tries are joined in one task, about.
TRIE_SIZE = 50_000
#: Node pairs that are followed at once; bounds the memory of a join.
FRONTIER = 500_000
#: Shingles whose bits are added up in one 16-bit counter.
COUNTED = 65_535


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3, seed: int = 42) -> DataFrame:
    """The 64-bit SimHash of each text as doc_id and fingerprint (long).

    Letters A-Z are lower-cased; words are runs of characters other than ASCII white space. Each
    run of ``shingle`` words, repeats included, is joined by spaces and hashed with XXH64; a text
    with fewer words is one shingle. A bit is set if it is set in more than half of the hashes.
    A text without words, or null, has fingerprint 0.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES):
            values = np.array([_simhash(text, shingle, seed) for text in
                               utf8(part.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view("i8"))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, "doc_id long, fingerprint long")


def _simhash(text: bytes, shingle: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in
                          zip(starts.tolist(), last.tolist(), strict=False)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), COUNTED):
        some = hashes[low:low + COUNTED]
        for bit in range(16):
            lanes = ((some >> np.uint64(bit)) & np.uint64(0x0001000100010001)).sum()
            counts[bit::16] += np.array([lanes]).view("u2")
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def near_duplicates(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked by chains of at most ``max_bits`` differing
    bits. Takes doc_id and fingerprint; returns them with component_id, the smallest doc_id in
    the group.

    Fingerprints within the budget agree on one of ``max_bits + 1`` blocks of bits at least.
    Rotated so that this block leads, they share a subtree of a binary trie, which a task joins
    with itself. Equal fingerprints are joined once. Rows without an id get the group of their
    fingerprint, which is null if no row of the group has an id.
    """
    ship_package(prints.sparkSession)
    prints = materialize(prints.select("doc_id", "fingerprint"), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                           "fingerprints")
    block = 64 // (max_bits + 1)
    n_tries = distinct.count() * (max_bits + 1) // TRIE_SIZE + 1

    def join(table: pa.Table) -> pa.Table:
        values = table.column("value").to_numpy().view("u8")
        turn = table.column("turn")[0].as_py()
        values = np.sort(values)
        labels = join_tries(values, block, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(values)))
        a, b = (_rotate(values[each], 64 - turn).view("i8") for each in (linked, labels[linked]))
        return pa.table({"a": a, "b": b})

    turns = F.explode(F.array(*[F.struct(
        F.lit(turn).alias("turn"), _rotated("fingerprint", turn).alias("value"))
        for turn in range(0, block * (max_bits + 1), block)]))
    tries = distinct.select(turns.alias("t")).select(
        "t.*", F.pmod(F.xxhash64("t.turn", F.shiftrightunsigned("t.value", 64 - block)),
                      F.lit(n_tries)).alias("trie"))
    links = tries.groupBy("turn", "trie").applyInArrow(join, "a long, b long")
    groups = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"),
                           "fingerprint", "left")
    groups = materialize(groups.withColumn("component", F.coalesce("component", "fingerprint")),
                         "components")
    named = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(groups.join(named, "component").select("fingerprint", "component_id"),
                        "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _rotated(column: str, turn: int) -> F.Column:
    if not turn:
        return F.col(column)
    return F.shiftleft(column, turn).bitwiseOR(F.shiftrightunsigned(column, 64 - turn))


def _rotate(values: np.ndarray, turn: int) -> np.ndarray:
    if turn % 64 == 0:
        return values
    return (values << np.uint64(turn)) | (values >> np.uint64(64 - turn))


def join_tries(values: np.ndarray, block: int, max_bits: int) -> np.ndarray:
    """Labels that join sorted fingerprints with equal leading ``block`` bits and at most
    ``max_bits`` differing ones.

    A trie node is a range of the sorted values. Pairs of nodes are followed down together; a pair
    is dropped when its differing bits exceed the budget, or when all its values are joined
    already. The budget grows from one bit, so dense groups are joined through their nearest
    members and their other pairs are never listed.
    """
    labels = np.arange(len(values))
    for budget in range(1, max_bits + 1):
        labels = _join_within(values, 64 - block, budget, labels)
    return labels


def _join_within(values: np.ndarray, depth: int, budget: int, labels: np.ndarray) -> np.ndarray:
    heads = np.flatnonzero(np.append(True, values[1:] >> np.uint64(depth)
                                     != values[:-1] >> np.uint64(depth)))
    ends = np.append(heads[1:], len(values))
    work = [(depth - 1, np.stack([heads, ends, heads, ends, np.zeros_like(heads)]))]
    while work:
        bit, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            work += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        pairs = _open_pairs(pairs, labels)
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaves], b[leaves]
        near = np.bitwise_count(values[left] ^ values[right]) <= budget
        labels = join_items(labels, left[near], right[near])
        pairs = pairs[:, ~leaves]
        if bit >= 0 and pairs.shape[1]:
            work.append((bit - 1, _children(values, bit, pairs, budget)))
    return labels


def _open_pairs(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The node pairs with values that are not all in one group yet."""
    changes = np.cumsum(np.append(0, labels[1:] != labels[:-1]))
    a, a_end, b, b_end, _ = pairs
    joined = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
              & (labels[a] == labels[b]))
    return pairs[:, ~joined]


def _children(values: np.ndarray, bit: int, pairs: np.ndarray, budget: int) -> np.ndarray:
    ones = np.append(0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64))
    a, a_end, b, b_end, errors = pairs
    a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
    other = a != b
    found = [np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
             np.stack([a, a_mid, b_mid, b_end, errors + 1]),
             np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, other]]
    found = np.concatenate(found, axis=1)
    return found[:, (found[0] < found[1]) & (found[2] < found[3]) & (found[4] <= budget)]


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """One row, with all its columns, of each group of near duplicates: that with the smallest
    doc_id. Rows without a doc_id come last.

    Ids may be missing or repeated, so each row gets a key of its own, which decides between rows
    with one id. The keyed rows are written once, as keys made anew could differ. The input's columns
    travel as one struct, so their names are free."""
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("key"),
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")), "documents")
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id",
                     "key").alias("doc_id")
    texts = rows.select("key", "document.text")
    prints = fingerprints(texts, "key").withColumnRenamed("doc_id", "key")
    groups = near_duplicates(prints.join(rows.select("key", place), "key")
                             .select("doc_id", "fingerprint"))
    later = groups.where("doc_id.key != component_id.key").select("doc_id.key")
    return rows.join(later, "key", "left_anti").select("document.*")


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document in its near-duplicate group."""
    groups = near_duplicates(fingerprints(read_table(spark, root, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")
