"""Quality rules on repetition inside a text, measured on its suffix array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import WordIds, run_starts, text_blocks, utf8
from tonality.llm.suffixes import longest_repeats
from tonality.sources.tables import read_table
from tonality.sources.workspace import ship_package

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Text in one suffix array; bounds its memory.
BLOCK_BYTES = 4 << 20

MEASURES = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, n_long_repeat_words long, longest_repeat long,
    repeats array<struct<start: int, length: int>>"""


def measure_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       window: int = 3, long_repeat: int = 20) -> DataFrame:
    """Word, symbol and line counts of every text and its repeated substrings.

    Words are runs of characters other than ASCII white space. The suffix array of a text's
    words gives, through its longest-common-prefix intervals, the longest repeated substring at
    each word; the spans of repeats of at least ``window`` words (``n_repeat_words``) and of at
    least ``long_repeat`` words (``n_long_repeat_words``, and ``repeats`` as maximal runs of
    words) are united, so a word counts once however often it is covered. ``longest_repeat`` is
    the length in words of the longest substring that occurs twice, overlaps included.

    One row per input row, repeated rows and rows without an id included. A null or empty text
    has zero counts. Other columns are not read.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES):
            texts = utf8(part.column("text"))
            yield _measures(part.column("doc_id"), texts, window, long_repeat)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, MEASURES)


def _measures(ids: pa.Array, texts: list[bytes], window: int, long_repeat: int) -> pa.RecordBatch:
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    symbols = WordIds().of([word for each in words for word in each])
    if len(symbols):
        symbols = owner * (int(symbols.max()) + 1) + symbols
    room = np.repeat(ends, counts) - np.arange(len(symbols))
    longest = longest_repeats(symbols, room)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marks], minlength=len(texts))

    covered = _covered(longest, long_repeat)
    first = np.flatnonzero(covered & (run_starts(owner) | ~np.roll(covered, 1)))
    last = np.flatnonzero(covered & (np.roll(run_starts(owner), -1) | ~np.roll(covered, -1)))
    peaks = np.zeros(len(texts), np.int64)
    np.maximum.at(peaks, owner[longest > 0], longest[longest > 0])
    runs = pa.StructArray.from_arrays(
        [pa.array((first - (ends - counts)[owner[first]]).astype(np.int32)),
         pa.array((last - first + 1).astype(np.int32))], ["start", "length"])
    offsets = np.append(0, np.cumsum(np.bincount(owner[first], minlength=len(texts))))
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return pa.RecordBatch.from_arrays([
        ids, pa.array(counts),
        pa.array([len(text.decode("utf-8", "replace")) - sum(text.count(c) for c in WHITE_SPACE)
                  for text in texts], pa.int64()),
        pa.array([sum(text.count(c) for c in SYMBOLS) for text in texts], pa.int64()),
        pa.array([len(each) - len(set(each)) for each in lines], pa.int64()),
        pa.array(per_text(_covered(longest, window))), pa.array(per_text(covered)),
        pa.array(peaks), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs),
    ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_long_repeat_words", "longest_repeat", "repeats"])


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside a repeat of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + longest[starts], 1)
    return np.cumsum(change[:-1]) > 0


def judge_repetition(measures: DataFrame, min_words: int = 50, max_window_percent: int = 50,
                     max_long_percent: int = 25, max_longest: int = 100) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the measures.

    A text fails the base rules with fewer than ``min_words`` words or with more than
    ``max_window_percent`` percent of them in repeated short windows. Of the rest, a text is
    kept unless long repeats cover more than ``max_long_percent`` percent of it or its longest
    repeat exceeds ``max_longest`` words.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_window_percent * F.col("n_words")))
    repetitive = ((100 * F.col("n_long_repeat_words") > max_long_percent * F.col("n_words"))
                  | (F.col("longest_repeat") > max_longest))
    return measures.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~repetitive})


def repetition_job(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return judge_repetition(measure_repetition(read_table(spark, root, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_long_repeat_words", "longest_repeat")
