"""Removes strings of bytes that an earlier document holds, by suffix sorting in buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.passages import (BLOCK_BYTES, CROWD, PIECE_BYTES, Symbols, Windows,
                                     cut_shared_passages)
from tonality.llm.suffixes import refine
from tonality.sources.tables import read_table


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        width: int = 50, block_bytes: int = BLOCK_BYTES,
                        crowd: int = CROWD, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Texts without the bytes of any ``width``-byte string that an earlier document holds too.

    A text is its UTF-8 bytes. A string is removed if it also starts somewhere in a document with
    a smaller id; overlaps count, matches never cross documents, and strings are judged on the
    input, not on what is left. Suffixes that can share a string meet in one bucket and are sorted
    there by bucket-pointer refinement.

    Returns doc_id, kept (the remaining bytes, which may cut a character), n_bytes, n_removed and
    n_spans (maximal removed runs), one row per input row. A null text counts as empty. Rows that
    repeat an id and a text are one document and treated alike; a row without an id is compared
    with nothing and stays whole. Other columns are not read. ``width`` is at least 16.

    Texts are worked on in blocks of about ``block_bytes``, and within them in pieces of
    ``piece_bytes``, which changes no result. The strings of a minimiser that ``crowd`` blocks hold are
    spread over all buckets as 128-bit digests, so there two strings count as equal if their digests
    are.
    """
    def group(text: bytes, room: np.ndarray, places: np.ndarray) -> np.ndarray:
        return sort_suffixes(np.frombuffer(text, np.uint8), room, places, width)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    windows = Windows(width, width // 2, _read_bytes, group, _bytes, _join_bytes,
                      _cut_bytes, piece_bytes=piece_bytes)
    return cut_shared_passages(rows, windows, block_bytes, crowd).select(
        "doc_id", "kept", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans")


def sort_suffixes(text: np.ndarray, room: np.ndarray, places: np.ndarray,
                  width: int) -> np.ndarray:
    """Bucket numbers of the suffixes at ``places`` by their first ``width`` bytes.

    The first buckets hold suffixes with equal 4-byte beginnings. Suffixes of a bucket are then
    sorted by the bucket numbers at the offset up to which they are known to agree. These numbers
    are already refined themselves, so the depth doubles each time. A suffix that is alone in its
    bucket is settled. ``room`` is the number of bytes from each place to the end of its string;
    a suffix takes part while it has as many bytes as the buckets are deep.
    """
    n, depth = len(text), 4
    bucket = np.zeros(n, np.int64)
    members = np.flatnonzero(room >= depth)
    start = np.zeros(len(members), np.int64)
    for offset in range(depth):
        start = start << 8 | text[members + offset]
    members, alone = refine(bucket, members, start)
    while depth < width:
        step = min(depth, width - depth)
        members = members[~alone]
        members = members[room[members] >= depth + step]
        members, alone = refine(bucket, members, bucket[members + step])
        depth += step
    return bucket[places]


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _read_bytes(texts: list[bytes]) -> Symbols:
    packed = _bytes(b"".join(texts))
    places = np.arange(len(packed))
    return Symbols(packed.astype(np.uint64), places, places + 1, packed,
                   np.fromiter(map(len, texts), np.int64, len(texts)))


def _join_bytes(text: np.ndarray, keep: np.ndarray) -> bytes:
    return text[keep].tobytes()


def _cut_bytes(text: bytes, start: int, size: int, overlap: int) -> tuple[int, int]:
    end = min(start + size, len(text))
    return end, min(end + overlap, len(text))


def byte_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its bytes, how many of them repeat strings of earlier documents, in how many
    runs, and a SHA-256 of the bytes that stay."""
    kept = drop_repeated_bytes(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
