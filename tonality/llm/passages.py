"""Passages that several documents share, found exactly with one read of the texts per phase.

A window is a fixed number of consecutive symbols (words or bytes) of one document. Equal
windows hold the same minimiser, the smallest hash of the short strings inside them, so windows
can be compared minimiser by minimiser. The work runs on blocks of documents and buckets of
minimisers:

1. Every block reports the minimisers of its windows, four bytes each.
2. Every bucket answers with the minimisers that occur in more than one document.
3. For those alone, a block packs each run of windows with one minimiser as one string and
   sends it to the bucket. Equal strings of one block travel once, from the smallest document.
   A minimiser that very many blocks hold would crowd its bucket with different strings. Its
   windows travel one by one instead, as 128-bit digests that spread them over all buckets.
4. Every bucket groups equal windows and reports those that start in a smaller document too.
5. Every block unites the reported windows and cuts them out of its texts.

The shuffled texts of the blocks are the same exchange in steps 1, 3 and 5. Blocks and buckets
hold a bounded share of the input, and their number grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.blocks import ranges, run_starts, utf8
from tonality.sources.workspace import ship_package

#: Text bytes of one block.
BLOCK_BYTES = 4 << 20
#: Blocks whose volume of text, before packing, makes one bucket of minimisers.
BUCKET_BLOCKS = 4
#: Blocks that must hold a minimiser for it to count as crowded.
CROWD = 256
#: Symbols and text bytes that are worked on at once within a block or a bucket.
PIECE_BYTES = 1 << 20

SEGMENT = np.dtype([("key", "u4"), ("print", "u8"), ("id", "i8"), ("doc", "i4"), ("first", "i4"),
                    ("windows", "i4"), ("size", "i4")])
SPAN = np.dtype([("doc", "i4"), ("first", "i4"), ("windows", "i4")])
_NO_SPANS = np.zeros(0, SPAN)


@dataclass
class Symbols:
    """Texts in a row as symbols: a hash and the place in ``packed`` of each, and their counts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    packed: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Windows:
    """How texts are read and their windows compared.

    ``read`` turns texts into symbols; ``group`` takes packed strings in a row, the number of
    symbols from each one to the end of its string and the places of the windows, and numbers
    the windows so that equal ones get equal numbers. ``split`` gives the symbols of one text and
    ``join`` a text of those that a mask keeps. ``cut`` takes a text, a start, a size and a number of
    symbols; it gives the end of a part of about that size and the end of as many symbols after it.
    ``gram`` is the number of symbols in the strings that minimisers are chosen from, ``glue`` stands
    between the parts of a text, and ``piece_bytes`` are worked on at once within a block.
    """

    width: int
    gram: int
    read: Callable[[list[bytes]], Symbols]
    group: Callable[[bytes, np.ndarray, np.ndarray], np.ndarray]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence, np.ndarray], bytes]
    cut: Callable[[bytes, int, int, int], tuple[int, int]]
    glue: bytes = b""
    piece_bytes: int = PIECE_BYTES

    def parts(self, text: bytes, overlap: int = 0) -> Iterator[tuple[int, int, int]]:
        """A text in parts of about ``piece_bytes``, as the start and end of each and the end of the
        next ``overlap`` symbols after it."""
        start = 0
        while start < len(text):
            end, stop = self.cut(text, start, self.piece_bytes, overlap)
            yield start, end, stop
            start = end


def cut_shared_passages(docs: DataFrame, windows: Windows, block_bytes: int = BLOCK_BYTES,
                        crowd: int = CROWD) -> DataFrame:
    """Texts without the symbols of windows that also start in a document with a smaller id.

    ``docs`` has the columns doc_id (long) and text. Returns doc_id, kept (binary), n_symbols,
    n_removed and n_spans, the number of maximal removed runs. Rows without an id are compared with
    nothing and go to no block.
    """
    ship_package(docs.sparkSession)
    unnamed, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_buckets = size // block_bytes + 1, size // (BUCKET_BLOCKS * block_bytes) + 1
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))

    def report(table: pa.Table) -> pa.Table:
        return _table(_reported(_pieces(table, windows), n_buckets, _block(table)),
                      {"block": pa.int32(), "bucket": pa.int32(), "keys": pa.binary()})

    def pack(table: pa.Table, answers: pa.Table) -> pa.Table:
        wanted, crowded = _wanted(answers, n_buckets)
        rows = _packed(_pieces(table, windows), wanted, crowded, n_buckets, windows,
                       _block(table)) if len(wanted) else iter(())
        return _table(rows, {"block": pa.int32(), "bucket": pa.int32(), "segments": pa.binary(),
                             "packed": pa.binary()})

    def answer(table: pa.Table) -> pa.Table:
        return _table(_shared_keys(table, crowd),
                      {"block": pa.int32(), "bucket": pa.int32(), "keys": pa.binary()})

    def compare(table: pa.Table) -> pa.Table:
        return _table(_compared(table, n_buckets, windows), {"block": pa.int32(), "spans": pa.binary()})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        return _table(_remaining(table, spans, windows), remaining)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((None, *_without(text, _NO_SPANS, windows)) for text in utf8(batch.column("text")))
            yield from _table(rows, remaining).to_batches()

    remaining = {"doc_id": pa.int64(), "kept": pa.binary(), "n_symbols": pa.int64(),
                 "n_removed": pa.int64(), "n_spans": pa.int64()}
    schema = "doc_id long, kept binary, n_symbols long, n_removed long, n_spans long"

    reports = blocks.groupBy("block").applyInArrow(report, "block int, bucket int, keys binary")
    answers = reports.groupBy("bucket").applyInArrow(answer, "block int, bucket int, keys binary")
    segments = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        pack, "block int, bucket int, segments binary, packed binary")
    spans = segments.groupBy("bucket").applyInArrow(compare, "block int, spans binary")
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, schema).unionByName(unnamed.select("text").mapInArrow(keep, schema))


def _table(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> pa.Table:
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return pa.table({name: pa.array(each, kind)
                     for (name, kind), each in zip(columns.items(), values, strict=True)})


def _block(table: pa.Table) -> int:
    return table.column("block")[0].as_py() if table.num_rows else 0


@dataclass
class Piece:
    """Some documents of a block in a fixed order, or a part of a long one that ``offset`` symbols
    precede, with the minimiser of each of their windows."""

    first_doc: int
    offset: int
    ids: np.ndarray
    symbols: Symbols
    grams: np.ndarray
    places: np.ndarray
    minima: np.ndarray
    owners: np.ndarray


def _in_order(table: pa.Table) -> tuple[list[int], list[bytes]]:
    """The rows of a block by id and text: rows arrive in any order each time they are read."""
    ids, texts = table.column("doc_id").to_pylist(), utf8(table.column("text"))
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return [ids[i] for i in order], [texts[i] for i in order]


def _pieces(table: pa.Table, windows: Windows) -> Iterator[Piece]:
    ids, texts = _in_order(table)
    start = 0
    while start < len(ids):
        stop, size = start, 0
        while stop < len(ids) and (stop == start or size + len(texts[stop]) <= windows.piece_bytes):
            size += len(texts[stop])
            stop += 1
        if size <= windows.piece_bytes:
            yield from _piece(start, 0, ids[start:stop], texts[start:stop], windows)
        else:
            offset = 0
            for low, high, last in windows.parts(texts[start], windows.width - 1):
                yield from _piece(start, offset, ids[start:stop], [texts[start][low:last]], windows)
                offset += len(windows.split(texts[start][low:high]))
        start = stop


def _piece(first_doc: int, offset: int, ids: list[int], texts: list[bytes],
           windows: Windows) -> Iterator[Piece]:
    """The piece of some texts, if they have enough symbols for a window."""
    symbols = windows.read(texts)
    n = len(symbols.hashes)
    if n >= windows.width:
        grams = _gram_hashes(symbols.hashes, windows.gram)
        minima = _rolling_minima(grams, windows.width - windows.gram + 1)
        owners = np.repeat(np.arange(len(texts)), symbols.counts)
        places = np.flatnonzero(owners[:n - windows.width + 1] == owners[windows.width - 1:])
        yield Piece(first_doc, offset, np.array(ids, np.int64), symbols, grams, places,
                    minima[places], owners)


def _gram_hashes(hashes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each ``gram`` consecutive symbols, mixed so that its order is random."""
    factor, length = 0x9E3779B97F4A7C15, 1
    while length < gram:
        step = min(length, gram - length)
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor = pow(factor, 3, 1 << 64)
        length += step
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def _reported(pieces: Iterator[Piece], n_buckets: int, block: int) -> Iterator[tuple]:
    """Per bucket, the minimisers of the block: those of several documents, then the others."""
    found = []
    for piece in pieces:
        heads = np.flatnonzero(run_starts(piece.minima) | run_starts(piece.owners[piece.places]))
        found.append((piece.minima[heads], piece.ids[piece.owners[piece.places[heads]]]))
    if not found:
        return
    minima, ids = (np.concatenate(each) for each in zip(*found, strict=True))
    order = np.lexsort((ids, minima))
    minima, ids = minima[order], ids[order]
    heads = np.flatnonzero(run_starts(minima))
    last = np.append(heads[1:], len(minima)) - 1
    minima, several = minima[heads], ids[heads] != ids[last]
    buckets, keys = _keys(minima, n_buckets)
    order = np.lexsort((keys, ~several, buckets))
    buckets, keys, several = buckets[order], keys[order], several[order]
    heads = np.flatnonzero(run_starts(buckets))
    for low, high in zip(heads, np.append(heads[1:], len(buckets)), strict=True):
        n_several = np.uint32(several[low:high].sum())
        yield block, int(buckets[low]), n_several.tobytes() + keys[low:high].tobytes()


def _keys(minima: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each minimiser and its 32-bit key there. Equal keys of different minimisers
    only bring windows together that turn out to differ."""
    buckets = (minima % np.uint64(n_buckets)).astype(np.int64)
    return buckets, ((minima // np.uint64(n_buckets)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _shared_keys(table: pa.Table, crowd: int) -> Iterator[tuple]:
    """The keys of a bucket that occur in several documents, sent back to their blocks: those of
    at least ``crowd`` blocks, then the others."""
    parts = [np.frombuffer(keys, np.uint32) for keys in table.column("keys").to_pylist()]
    every = np.concatenate([np.unique(part[1:]) for part in parts])
    every.sort()
    several = np.unique(np.concatenate([_repeated(every, 2),
                                        *(part[1:1 + part[0]] for part in parts)]))
    crowded = _repeated(every, crowd)
    blocks, buckets = (table.column(name).to_pylist() for name in ("block", "bucket"))
    for block, bucket, part in zip(blocks, buckets, parts, strict=True):
        hits = part[1:][_among(part[1:], several)]
        if len(hits):
            first = _among(hits, crowded)
            yield block, bucket, b"".join((np.uint32(first.sum()).tobytes(),
                                           hits[first].tobytes(), hits[~first].tobytes()))


def _repeated(values: np.ndarray, times: int) -> np.ndarray:
    """The distinct sorted values that occur at least ``times`` times."""
    last = values[times - 1:]
    return np.unique(last[last == values[:len(last)]])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Marks the values that are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _wanted(answers: pa.Table, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The shared minimisers of a block and the crowded ones among them, each with bucket and key
    as one number, sorted."""
    shared, crowded = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for bucket, part in zip(answers.column("bucket").to_pylist(),
                            answers.column("keys").to_pylist(), strict=True):
        part = np.frombuffer(part, np.uint32)
        codes = part[1:].astype(np.uint64) * np.uint64(n_buckets) + np.uint64(bucket)
        shared.append(codes)
        crowded.append(codes[:part[0]])
    return np.sort(np.concatenate(shared)), np.sort(np.concatenate(crowded))


def _packed(pieces: Iterator[Piece], wanted: np.ndarray, crowded: np.ndarray, n_buckets: int,
            windows: Windows, block: int) -> Iterator[tuple]:
    """Runs of windows with one shared minimiser, as strings by bucket, and the windows of crowded
    minimisers, as digests in buckets of their own after the others.

    Of equal strings, only those of the smallest document travel. The others are known to be
    removed; only their places pass through a bucket, which the block's number chooses.
    """
    found = []
    for piece in pieces:
        heads = np.flatnonzero(run_starts(piece.minima) | run_starts(piece.owners[piece.places]))
        runs = np.diff(np.append(heads, len(piece.places)))
        buckets, keys = _keys(piece.minima[heads], n_buckets)
        codes = keys.astype(np.uint64) * np.uint64(n_buckets) + buckets.astype(np.uint64)
        alone = _among(codes, crowded)
        hit = _among(codes, wanted) & ~alone
        found.append((*_strings(piece, heads[hit], runs[hit], keys[hit], windows), buckets[hit]))
        if alone.any():
            segments, text = _digests(piece, ranges(heads[alone], runs[alone]), windows)
            spread = (segments["print"] % np.uint64(n_buckets)).astype(np.int64)
            found.append((segments, text, n_buckets + spread))
    if not found:
        return
    segments, text, buckets = (np.concatenate(each) for each in zip(*found, strict=True))
    copies = _copies(segments, text)
    starts = np.cumsum(segments["size"], dtype=np.int64) - segments["size"]
    buckets[copies] = block % n_buckets
    for name in ("key", "print", "id", "size"):
        segments[name][copies] = 0
    order = np.lexsort((segments["key"], copies, buckets))
    heads = np.flatnonzero(run_starts(buckets[order]))
    for low, high in zip(heads, np.append(heads[1:], len(order)), strict=True):
        own = order[low:high]
        packed = text[ranges(starts[own], segments["size"][own].astype(np.int64))].tobytes()
        columns = b"".join(segments[name][own].tobytes() for name in SEGMENT.names)
        yield (block, int(buckets[own[0]]), zstandard.compress(columns, 1),
               zstandard.compress(packed, 3))


def _strings(piece: Piece, heads: np.ndarray, runs: np.ndarray, keys: np.ndarray,
             windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """One segment for each run of windows, and their texts in a row."""
    first = piece.places[heads]
    start = piece.symbols.starts[first]
    end = piece.symbols.ends[first + runs + windows.width - 2]
    sums = np.append(np.uint64(0), np.cumsum(piece.grams, dtype=np.uint64))
    segments = _segments(piece, first)
    segments["key"], segments["windows"], segments["size"] = keys, runs, end - start
    segments["print"] = sums[first + runs + windows.width - windows.gram] - sums[first]
    return segments, piece.symbols.packed[ranges(start, end - start)]


def _digests(piece: Piece, members: np.ndarray,
             windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """One segment for each window; half of its digest is the print, the other half the text."""
    first = piece.places[members]
    segments = _segments(piece, first)
    segments["print"] = _gram_hashes(piece.symbols.hashes, windows.width)[first]
    segments["windows"], segments["size"] = 1, 8
    rest = _gram_hashes(piece.grams, windows.width - windows.gram + 1)[first]
    return segments, rest.view(np.uint8)


def _segments(piece: Piece, first: np.ndarray) -> np.ndarray:
    """Segments that start at the symbols ``first``, with their documents and places there."""
    owners = piece.owners[first]
    segments = np.zeros(len(first), SEGMENT)
    segments["id"], segments["doc"] = piece.ids[owners], owners + piece.first_doc
    before = np.cumsum(piece.symbols.counts) - piece.symbols.counts
    segments["first"] = first - before[owners] + piece.offset
    return segments


def _copies(segments: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks segments whose string is that of a segment in a document with a smaller id."""
    sizes = segments["size"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    order = np.lexsort((segments["id"], sizes, segments["print"]))
    place = np.arange(len(order))
    fresh = run_starts(segments["print"][order]) | run_starts(sizes[order])
    model = order[np.maximum.accumulate(np.where(fresh, place, 0))]
    later = np.flatnonzero(segments["id"][order] > segments["id"][model])
    copies = np.zeros(len(segments), bool)
    for some in np.array_split(later, int(sizes[order[later]].sum()) // PIECE_BYTES + 1):
        if len(some):
            length = sizes[order[some]]
            same = (text[ranges(starts[order[some]], length)]
                    == text[ranges(starts[model[some]], length)])
            copies[order[some]] = np.logical_and.reduceat(same, np.cumsum(length) - length)
    return copies


def _compared(table: pa.Table, n_buckets: int, windows: Windows) -> Iterator[tuple]:
    """The windows of a bucket that start in a smaller document too, by block. Digests, in the
    buckets from ``n_buckets`` on, are equal or not as a whole."""
    segments, texts, blocks = [], [], []
    for block, packed, text in zip(*(table.column(name).to_pylist()
                                     for name in ("block", "segments", "packed")), strict=True):
        columns = zstandard.decompress(packed)
        part = np.zeros(len(columns) // SEGMENT.itemsize, SEGMENT)
        at = 0
        for name in SEGMENT.names:
            kind = SEGMENT[name]
            part[name] = np.frombuffer(columns, kind, len(part), at)
            at += kind.itemsize * len(part)
        segments.append(part)
        texts.append(np.frombuffer(zstandard.decompress(text), np.uint8))
        blocks.append(np.full(len(part), block, np.int32))
    segments, text, blocks = (np.concatenate(each) for each in (segments, texts, blocks))
    starts = np.cumsum(segments["size"], dtype=np.int64) - segments["size"]
    removed = segments["size"] == 0
    open_ = np.flatnonzero(~removed)
    removed[open_] = _copies(segments[open_], text)
    found = [(blocks[removed], _spans(segments[removed]))]
    digests = table.column("bucket")[0].as_py() >= n_buckets
    open_ = np.flatnonzero(~removed & (not digests))
    order = open_[np.lexsort((segments["id"][open_], segments["key"][open_]))]
    heads = np.flatnonzero(run_starts(segments["key"][order]))
    counts = np.diff(np.append(heads, len(order)))
    several = segments["id"][order[heads]] != segments["id"][order[heads + counts - 1]]
    order = order[np.repeat(several, counts)]
    counts = counts[several]
    volume = np.add.reduceat(segments["size"][order], np.cumsum(counts) - counts) \
        if len(counts) else counts
    cuts = np.flatnonzero(run_starts(np.cumsum(volume) // PIECE_BYTES))[1:]
    for some in np.split(order, np.cumsum(counts)[cuts - 1]) if len(order) else ():
        found.append(_later_windows(segments[some], blocks[some],
                                    text[ranges(starts[some], segments["size"][some]
                                                .astype(np.int64))], windows))
    blocks, spans = (np.concatenate(each) for each in zip(*found, strict=True))
    if not len(blocks):
        return
    order = np.argsort(blocks, kind="stable")
    blocks, spans = blocks[order], spans[order]
    heads = np.flatnonzero(run_starts(blocks))
    for low, high in zip(heads, np.append(heads[1:], len(blocks)), strict=True):
        yield int(blocks[low]), zstandard.compress(spans[low:high].tobytes(), 1)


def _spans(segments: np.ndarray) -> np.ndarray:
    spans = np.zeros(len(segments), SPAN)
    for name in SPAN.names:
        spans[name] = segments[name]
    return spans


def _later_windows(segments: np.ndarray, blocks: np.ndarray, text: np.ndarray,
                   windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    lengths = segments["windows"].astype(np.int64) + windows.width - 1
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(ends[-1])
    places = np.flatnonzero(room >= windows.width)
    owner = np.repeat(np.arange(len(segments)), segments["windows"])
    groups = windows.group(text.tobytes(), room, places)
    ids = segments["id"][owner]
    least = np.full(int(groups.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, ids)
    later = np.flatnonzero(ids > least[groups])
    heads = np.flatnonzero(run_starts(owner[later]) | (np.diff(later, prepend=-2) != 1)) \
        if len(later) else later
    spans = np.zeros(len(heads), SPAN)
    own = owner[later[heads]]
    spans["doc"] = segments["doc"][own]
    spans["first"] = (segments["first"][own] + places[later[heads]] - (ends - lengths)[own])
    spans["windows"] = np.diff(np.append(heads, len(later)))
    return blocks[own], spans


def _remaining(table: pa.Table, answers: pa.Table, windows: Windows) -> Iterator[tuple]:
    ids, texts = _in_order(table)
    spans = [np.frombuffer(zstandard.decompress(each), SPAN)
             for each in answers.column("spans").to_pylist()]
    spans = np.concatenate([_NO_SPANS, *spans])
    spans = spans[np.lexsort((spans["first"], spans["doc"]))]
    bounds = np.searchsorted(spans["doc"], np.arange(len(ids) + 1))
    for doc, text in enumerate(texts):
        yield ids[doc], *_without(text, spans[bounds[doc]:bounds[doc + 1]], windows)


def _without(text: bytes, spans: np.ndarray, windows: Windows) -> tuple[bytes, int, int, int]:
    """A text without the symbols that its spans, in order, cover; the numbers of its symbols, of those
    that are removed and of the runs that these form."""
    starts = spans["first"].astype(np.int64)
    ends = np.maximum.accumulate(starts + spans["windows"] + windows.width - 1)
    heads = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[:len(starts)])
    starts, ends = starts[heads], ends[np.append(heads[1:], len(ends)) - 1] if len(heads) else ends
    kept, n = [], 0
    for low, high, _ in windows.parts(text):
        symbols = windows.split(text[low:high])
        keep = np.ones(len(symbols), bool)
        first, last = np.searchsorted(ends, n, "right"), np.searchsorted(starts, n + len(symbols))
        for start, end in zip(starts[first:last].tolist(), ends[first:last].tolist(), strict=True):
            keep[max(start - n, 0):end - n] = False
        kept.append(windows.join(symbols, keep))
        n += len(symbols)
    return windows.glue.join(filter(None, kept)), n, int((ends - starts).sum()), len(starts)
