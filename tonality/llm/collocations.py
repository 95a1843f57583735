"""Phrases whose words occur together far more often than apart, per language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.llm.bitmaps import collect_bitmap, marked
from tonality.llm.blocks import run_starts, text_blocks
from tonality.llm.phrase_trie import WORD, PhraseTrie
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize, ship_package

#: Rows of a batch that a worker returns.
ROWS = 50_000
#: Pairs of words that a task adds up at once, about.
PAIRS = 4_000_000
#: Parts in which the phrases of a language are ranked before the best of each part are.
PARTS = 64

_STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


class Limits(NamedTuple):
    """What a worker holds: text bytes that are counted at once, phrases before half of them are
    written, and numbered words."""

    text: int = 4 << 20
    phrases: int = 500_000
    words: int = 500_000


def find_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      least_count: int = 100, longest: int = 5, top: int = 2000,
                      filter_bits: int = 27, limits: Limits = Limits()) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how strongly they cohere.

    Letters A-Z are lower-cased. A text is cut into pieces at ``. , ; : ! ?`` and line breaks, and a
    piece into words at blanks and tabs; phrases stay within a piece. A phrase that occurs ``a`` times
    (at least ``least_count``) is cut into two parts that occur ``l`` and ``r`` times; with ``n``
    words in the language, its score is the lowest floor(1000 * a * n / (l * r)) of its cuts, the
    first cut on ties. A phrase inside a longer one that occurs as often is left out.

    Workers count phrases in a HAT-trie and write whole subtrees as sorted runs, which are merged
    by ranges of phrases, so that a very common prefix is spread over several ranges. Words are
    counted first. A phrase is never more frequent than its parts, so pairs of frequent words are
    counted by hash next, and only phrases whose pairs are all frequent enter the trie. What is
    frequent reaches the workers as a bitmap of 2 ** ``filter_bits`` bits; words or pairs that share
    a bit are only counted in vain.

    Returns lang, rank (from 1), phrase, a, l, r, n and score, by descending score, descending ``a``
    and phrase. A null language is ``und``; null and empty texts have no words. Repeated rows
    count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                        F.col(text_column).alias("text")).where("text is not null")

    def share(slots: DataFrame) -> Broadcast:
        return texts.sparkSession.sparkContext.broadcast(collect_bitmap(slots, 1 << filter_bits))

    runs = materialize(count_phrases(texts, 1, limits), "word-runs")
    totals = runs.groupBy("lang").agg(F.sum("count").alias("n"))
    words = _merged(runs, least_count)
    common = share(words.select(F.shiftrightunsigned(
        F.xxhash64("lang", "phrase"), 64 - filter_bits).alias("slot")))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    pairs = share(frequent_pairs(texts, common, n_words, least_count, limits))
    runs = materialize(count_phrases(texts, longest, limits, pairs), "phrase-runs")
    return _ranked(_scored(words.unionByName(_merged(runs, least_count)), totals), top)


def _merged(runs: DataFrame, least_count: int) -> DataFrame:
    counts = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")).where(F.col("count") >= least_count)
    phrase = F.col("phrase").cast("string")
    return materialize(counts.select("lang", phrase.alias("phrase"), "count",
                                     F.size(F.split(phrase, " ")).alias("n_words")), "phrases")


def count_phrases(texts: DataFrame, longest: int, limits: Limits = Limits(),
                  pairs: Broadcast | None = None) -> DataFrame:
    """Sorted runs of lang, phrase (binary) and count, whose sums are the counts of all words or,
    with ``pairs``, of the phrases of 2 to ``longest`` words whose pairs are all in that bitmap."""
    ship_package(texts.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(longest, limits, None if pairs is None else pairs.value)
        for lang, words, carried in _word_lists(batches, limits.text, longest - 1):
            counter.add(lang, words, carried)
            yield from counter.spill()
        yield from counter.spill(everything=True)

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase binary, count long")


def frequent_pairs(texts: DataFrame, words: Broadcast, n_words: int, least_count: int,
                   limits: Limits = Limits()) -> DataFrame:
    """The places, in a bitmap of the size of ``words``, of all pairs of words from that bitmap
    that may be frequent.

    Pairs are counted by a code that can take at least 8 values for each of the ``n_words`` words of
    the texts, so few pairs share one. Codes travel as differences in sorted lists, a few bytes
    each, to the task that adds up their range.
    """
    ship_package(texts.sparkSession)
    bits = max(n_words.bit_length() + 3, 32)
    width = bits - (n_words // PAIRS).bit_length()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, size = _Vocabulary(), [], 0
        for lang, part, carried in _word_lists(batches, limits.text, 1):
            ids = vocabulary.number(lang, part)
            hashes = vocabulary.hashes(ids)
            known = (ids > 0) & _are_marked(words.value, hashes)
            codes = _pair_hashes(hashes)[known[:-1] & known[1:]] >> np.uint64(64 - bits)
            held.append(codes)
            size += len(codes)
            if size > PAIRS:
                yield _code_lists(np.concatenate(held), width)
                held, size = [], 0
            if len(vocabulary.listed) > limits.words:
                vocabulary = _Vocabulary()
        if size:
            yield _code_lists(np.concatenate(held), width)

    def add_up(table: pa.Table) -> pa.Table:
        lists = zip(table.column("codes").to_pylist(), table.column("counts").to_pylist(),
                    strict=True)
        codes, counts = (np.concatenate(each) for each in
                         zip(*(_unpacked(*each) for each in lists), strict=True))
        order = np.argsort(codes)
        codes = codes[order]
        heads = np.flatnonzero(run_starts(codes))
        often = np.add.reduceat(counts[order].astype(np.int64), heads) >= least_count
        slots = codes[heads[often]] >> np.uint64(bits - _bits(words.value))
        return pa.table({"slot": slots.astype(np.int64)})

    return texts.select("lang", "text").mapInArrow(
        count, "range int, codes binary, counts binary").groupBy("range").applyInArrow(
        add_up, "slot long")


def _code_lists(codes: np.ndarray, width: int) -> pa.RecordBatch:
    """Distinct codes and their counts, packed by ranges of 2 ** ``width`` codes. The bytes of the
    differences are stored by their place, as the high ones are mostly 0."""
    codes, counts = np.unique(codes, return_counts=True)
    ranges = (codes >> np.uint64(width)).astype(np.int32)
    heads = np.flatnonzero(run_starts(ranges))
    packed = []
    for low, high in zip(heads, np.append(heads[1:], len(codes)), strict=True):
        steps = np.diff(codes[low:high], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
        packed.append([zstandard.compress(each.tobytes(), 1)
                       for each in (steps.T, counts[low:high].astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges[heads]), *(pa.array([each[i] for each in packed], pa.binary())
                                    for i in range(2))], names=["range", "codes", "counts"])


def _unpacked(codes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps = np.frombuffer(zstandard.decompress(codes), np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(steps.T).view(np.uint64).reshape(-1)
    return np.cumsum(steps, dtype=np.uint64), np.frombuffer(zstandard.decompress(counts), "<u4")


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:-1] << np.uint64(1) | hashes[:-1] >> np.uint64(63)) ^ hashes[1:]


def _bits(bitmap: np.ndarray) -> int:
    return (8 * len(bitmap)).bit_length() - 1


def _are_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that the leading bits of each hash choose is set."""
    return marked(bitmap, hashes >> np.uint64(64 - _bits(bitmap)))


def _word_lists(batches: Iterable[pa.RecordBatch], size: int,
                overlap: int) -> Iterator[tuple[str, pa.Array, int]]:
    """The words of the texts by language, with a full stop between pieces, in lists from about
    ``size`` bytes. A list that goes on with a text begins with the last ``overlap`` words of the one
    before, whose number comes with it."""
    for part in text_blocks(batches, size):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(part.column("lang").to_pylist(),
                              part.column("text").cast(pa.binary()).to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            text = b"\n".join(texts).lower().translate(_STOPS)
            start, last = 0, []
            while start < len(text):
                stop = text.find(b" ", start + size)
                stop = len(text) if stop < 0 else stop
                words = _split(b"".join([*last, text[start:stop].replace(b".", b" . "), b" "]))
                yield lang, words, len(last)
                last = words[max(len(words) - overlap, 0):].to_pylist()
                start = stop


def _split(text: bytes) -> pa.Array:
    """The words of a text that ends with a blank, each with one blank after it."""
    data = np.frombuffer(text, np.uint8)
    keep = data != 32
    keep[1:] |= keep[:-1].copy()
    data = data[keep]
    ends = np.flatnonzero(data == 32) + 1
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class _Vocabulary:
    """Numbers the words of all languages; 0 is the full stop."""

    def __init__(self) -> None:
        self.by_lang: dict[str, _Words] = {}
        self.listed: list[tuple[str, bytes, int]] = [("", b".", 0)]
        self._hashes = np.zeros(0, np.uint64)

    def number(self, lang: str, words: pa.Array) -> np.ndarray:
        if lang not in self.by_lang:
            self.by_lang[lang] = _Words(lang, self.listed)
        coded = words.dictionary_encode()
        known = map(self.by_lang[lang].__getitem__, coded.dictionary.to_pylist())
        return np.fromiter(known, np.int64, len(coded.dictionary))[coded.indices.to_numpy()]

    def hashes(self, ids: np.ndarray) -> np.ndarray:
        """The hash of each word and its language, as ``xxhash64(lang, word)`` in SQL gives it."""
        fresh = [each[2] for each in self.listed[len(self._hashes):]]
        self._hashes = np.append(self._hashes, np.array(fresh, np.uint64))
        return self._hashes[ids]


class _Words(dict):
    """Numbers the words of one language, which come with a blank after them."""

    def __init__(self, lang: str, listed: list[tuple[str, bytes, int]]) -> None:
        super().__init__({b". ": 0})
        self.lang, self.listed = lang, listed
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.listed)
        word = word[:-1]
        self.listed.append((self.lang, word, xxhash.xxh64_intdigest(word, self.seed)))
        return number


class _Counter:
    """Counts the words or phrases of a task and returns them in sorted runs."""

    def __init__(self, longest: int, limits: Limits, pairs: np.ndarray | None) -> None:
        self.longest, self.limits, self.pairs = longest, limits, pairs
        self._restart()

    def _restart(self) -> None:
        self.trie, self.vocabulary = PhraseTrie(), _Vocabulary()
        self.words = np.zeros(0, np.int64)

    def add(self, lang: str, words: pa.Array, carried: int) -> None:
        """Counts the phrases of a list, except those within its first ``carried`` words."""
        ids = self.vocabulary.number(lang, words)
        if self.pairs is None:
            counts = np.bincount(ids, minlength=len(self.vocabulary.listed))
            counts[:len(self.words)] += self.words
            self.words = counts
            return
        joined = np.append((ids[:-1] > 0) & (ids[1:] > 0) & _are_marked(
            self.pairs, _pair_hashes(self.vocabulary.hashes(ids))), False)
        keys = ids.astype("<u4").tobytes()
        starts = np.flatnonzero(ids)
        numbers = ids[starts]
        for length in range(2, self.longest + 1):
            inside = joined[starts + length - 2]
            starts, numbers = starts[inside], numbers[inside]
            numbers = numbers * len(self.vocabulary.listed) + ids[starts + length - 1]
            _, first, numbers = np.unique(numbers, return_index=True, return_inverse=True)
            counts = np.bincount(numbers[starts + length > carried], minlength=len(first))
            for at, count in zip(starts[first].tolist(), counts.tolist(), strict=True):
                if count:
                    self.trie.add(keys[at * WORD:(at + length) * WORD], count)

    def spill(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """Runs of the largest subtrees if the trie is full, or of all of them."""
        listed = self.vocabulary.listed
        everything = everything or len(listed) > self.limits.words
        if not everything and self.trie.entries <= self.limits.phrases:
            return
        for number in np.flatnonzero(self.words[1:]).tolist() if everything else ():
            self.trie.add((number + 1).to_bytes(WORD, "little"), int(self.words[number + 1]))
        langs, run = [], []
        for first, found in self.trie.take_largest(0 if everything else self.limits.phrases // 2):
            langs += [listed[int.from_bytes(first, "little")][0]] * len(found)
            run += sorted((b" ".join([listed[i][1] for i in np.frombuffer(key, "<u4").tolist()]),
                           count) for key, count in found)
            if len(run) > ROWS:
                yield _run(langs, run)
                langs, run = [], []
        yield _run(langs, run)
        if everything:
            self._restart()


def _run(langs: list[str], run: list[tuple[bytes, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array([phrase for phrase, _ in run], pa.binary()),
         pa.array([count for _, count in run], pa.int64())], names=["lang", "phrase", "count"])


def _scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words that no longer one covers, with their lowest-scoring cut.

    If a longer phrase covers one, then so does one that is longer by a word, since a phrase in
    between occurs as often as both."""
    words = F.split("phrase", " ")
    several = frequent.where("n_words > 1")
    parts = several.where("n_words > 2").select("lang", "count", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("n_words") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("n_words") - 1), " "))).alias("phrase"))
    covered = parts.groupBy("lang", "phrase").agg(F.max("count").alias("covering"))
    open_ = several.join(covered, ["lang", "phrase"], "left").where(
        "covering is null or covering < count")

    cuts = open_.select("lang", "phrase", F.col("count").alias("a"), "n_words", words.alias("words"),
                        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(
        F.slice("words", F.col("cut") + 1, F.col("n_words") - F.col("cut")), " "))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side),
                                         F.col("count").alias(count)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    cuts = cuts.join(totals, "lang").withColumns({"above": 1000 * wide["a"] * wide["n"],
                                                  "below": wide["l"] * wide["r"]})
    return cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(
        F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language: those of many parts first, then those of all."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for keys in (["lang", part], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return phrases.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                          "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most coherent phrases of each language of the documents."""
    return find_collocations(read_table(spark, root, "documents"))
