"""Removes passages of words that an earlier document holds, by super-k-mer partitioning."""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import WordHashes, WordIds, run_starts
from tonality.llm.passages import (BLOCK_BYTES, CROWD, PIECE_BYTES, Symbols, Windows,
                                     cut_shared_passages)
from tonality.sources.tables import read_table

_HASHES = WordHashes()
_BLANK = re.compile(rb"[\x20\t-\r]")


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           width: int = 50, block_bytes: int = BLOCK_BYTES,
                           crowd: int = CROWD, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Texts without the words of any ``width``-word window that an earlier document holds too.

    Words are runs of characters other than ASCII white space. A window is removed if its words
    also start somewhere in a document with a smaller id; windows are judged on the input, not on
    what is left. Consecutive windows that share a minimiser travel as one packed string (a
    super-k-mer) to the minimiser's bucket, where sorting brings equal windows together.

    Returns doc_id, kept_text (the remaining words joined by one space), n_words, n_removed and
    n_passages (maximal removed runs of words), one row per input row. A null text counts as
    empty. Rows that repeat an id and a text are one document and treated alike; a row without
    an id is compared with nothing and stays whole. Other columns are not read.

    Texts are worked on in blocks of about ``block_bytes``, and within them in pieces of
    ``piece_bytes``, which changes no result. The windows of a minimiser that ``crowd`` blocks hold are
    spread over all buckets as 128-bit digests, so there two windows count as equal if their digests
    are.
    """
    def group(text: bytes, room: np.ndarray, places: np.ndarray) -> np.ndarray:
        return sort_windows(WordIds().of(text.split()), places, width)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    windows = Windows(width, min(8, width), _read_words, group, bytes.split, _join_words,
                      _cut_words, b" ", piece_bytes)
    return cut_shared_passages(rows, windows, block_bytes, crowd).select(
        "doc_id", F.col("kept").cast("string").alias("kept_text"),
        F.col("n_symbols").alias("n_words"), "n_removed", F.col("n_spans").alias("n_passages"))


def sort_windows(words: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Numbers the windows of ``width`` words at ``places`` so that equal windows, and only
    those, get equal numbers. Each sort orders windows of up to twice the length of the last one
    by their two halves."""
    ranks, length = words, 1
    while length < width:
        step = min(length, width - length)
        halves = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        if length + step == width:
            halves = halves[places]
        order = np.argsort(halves)
        ranks = np.empty(len(halves), np.int64)
        ranks[order] = np.cumsum(run_starts(halves[order])) - 1
        length += step
    return ranks if width > 1 else words[places]


def _read_words(texts: list[bytes]) -> Symbols:
    """Words with the white space between them reduced to one space after each word."""
    words = [text.split() for text in texts]
    every = [word for each in words for word in each]
    sizes = np.fromiter(map(len, every), np.int64, len(every)) + 1
    ends = np.cumsum(sizes)
    packed = np.frombuffer(b" ".join([*every, b""]), np.uint8)
    return Symbols(_HASHES.of(every), ends - sizes, ends, packed,
                   np.fromiter(map(len, words), np.int64, len(words)))


def _join_words(words: list[bytes], keep: np.ndarray) -> bytes:
    return b" ".join(compress(words, keep.tolist()))


def _cut_words(text: bytes, start: int, size: int, overlap: int) -> tuple[int, int]:
    blank = _BLANK.search(text, start + size)
    end = blank.start() if blank else len(text)
    return end, re.compile(rb"(?:[\x20\t-\r]*+[^\x20\t-\r]++){0,%d}+" % overlap).match(text, end).end()


def passage_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words, how many of them repeat an earlier document's passages and a
    SHA-256 of the text that stays."""
    kept = drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"), "n_passages")
