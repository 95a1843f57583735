"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import text_blocks, utf8
from tonality.sources.tables import read_table
from tonality.sources.workspace import ship_package

#: How a text is split before its pieces are encoded; belongs to the vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 4 << 20
#: Characters of a long text that are encoded at once.
CHUNK = 1 << 16
#: A space after a character that is no white space starts a new piece under any context.
_BOUNDARY = re.compile(r"(?<=\S)(?= )")
#: White space as the split pattern knows it, in runs that are too long for its engine.
LONG_BLANK = 100_000
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}"
                     % LONG_BLANK)
_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    if rank_file not in _ENCODINGS:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _ENCODINGS[rank_file] = tiktoken.Encoding(
            "local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[rank_file]


def safe_chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Parts of a text that encode to the same ids as the whole, each of ``size`` characters or
    up to the next safe boundary after them."""
    start = 0
    while len(text) - start > size:
        boundary = _BOUNDARY.search(text, start + size)
        if not boundary:
            break
        yield text[start:boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The ids of a text of any length, in parts.

    The pattern makes one piece of a run of white space, without its last character if text follows.
    Very long runs are encoded as such pieces, and the text between them in chunks."""
    start = 0
    for run in _BLANKS.finditer(text) if len(text) >= LONG_BLANK else ():
        yield from map(encoding.encode_ordinary, safe_chunks(text[start:run.start()]))
        start = run.end() - (run.end() < len(text))
        yield encoding._encode_single_piece(text[run.start():start])
    yield from map(encoding.encode_ordinary, safe_chunks(text[start:]))


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The content of a rank file, read by the driver and sent to every worker once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks: Broadcast, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every whole text as doc_id and ids, little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text. A null or empty text has no ids.
    One row per input row; other columns are not read.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for part in text_blocks(batches, BLOCK_BYTES):
            ids = [b"".join(np.array(some, "<u4").tobytes()
                            for some in encode_text(encoding, text.decode("utf-8", "replace")))
                   for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds ``decoded``, the raw bytes of the tokens, to rows of doc_id and ids. The bytes of a cut
    list of ids may end inside a character."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for part in text_blocks(batches, BLOCK_BYTES, "ids"):
            texts = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                     for ids in utf8(part.column("ids"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())],
                names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document, its token ids, their number, and SHA-256 digests of the ids and of the text
    that they decode to."""
    ranks = share_ranks(docs.sparkSession, rank_path)
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids")


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(read_table(spark, root, "documents"), default_rank_path()).drop("ids")
