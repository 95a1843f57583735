"""Secrets in texts: known shapes, and literals assigned to names that sound secret."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import text_blocks, utf8
from tonality.sources.tables import read_table
from tonality.sources.workspace import ship_package

BLOCK_BYTES = 4 << 20
#: Kinds of findings, in the order in which those at the same place are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of 16 or more is found at its start, as shorter runs never hold one.
_HEX = re.compile(r"[0-9a-f]{16,}")

#: A name and an assignment sign, in source code, YAML, JSON, INI, shell or a URL.
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*+")
_ASSIGNED = re.compile(rf"""(?<![A-Za-z0-9_.-])({_NAME.pattern})(?:\\*["'\])]){{0,2}}[\x20\t]*"""
                       r"""(?::=|=>|(?<![=!<>])=(?!=)|:)[\x20\t]*""")
#: A value in quotes, which are escaped if the value is part of another quoted one.
_QUOTED = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'"""
                     r"""|(\\+["'])(.*?)(?<!\\)\3""")
#: The end of a bare value: a delimiter, an escaped quote or the next parameter of a URL.
_BARE_END = re.compile(r"""[\s"'`,;(){}\[\]<>]|\\+["']|&(?:amp;)?[A-Za-z_][A-Za-z0-9_.-]*+=|\Z""",
                       re.ASCII)
#: How strongly a part of a name says that its value is secret.
NAME_SCORES = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2,
               "apikey": 3, "accesskey": 3, "privatekey": 3, "signingkey": 3, "encryptionkey": 3,
               "credential": 2, "auth": 1}
_NAME_PART = re.compile("|".join(sorted(NAME_SCORES, key=len, reverse=True)))
_HINT = re.compile("pass|pwd|secret|token|key|credential|auth", re.IGNORECASE | re.ASCII)
_PLACEHOLDER = re.compile(r"(?=\{\{|example|changeme|placeholder|your[_-]|xxxx|\*\*\*)",
                          re.IGNORECASE)


class Finding(NamedTuple):
    """A secret at code points ``start`` to ``end``, whose value begins at ``value``."""

    start: int
    kind: int
    end: int
    value: int


def scan_text(text: str, least_score: float = 5.0) -> list[Finding]:
    """Findings of all kinds by start and kind; see ``find_secrets``."""
    found = [Finding(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [Finding(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 18]
    found += [Finding(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if _HINT.search(text):
        known = sorted((each.value, each.end) for each in found)
        reach = [0, *accumulate((end for _, end in known), max)]
        found += [Finding(start, 3, end, start) for start, end in
                  _secret_literals(text, least_score)
                  if reach[bisect_right(known, (start, len(text)))] < end]
    return sorted(found)


def _secret_literals(text: str, least_score: float) -> list[tuple[int, int]]:
    """Places of literals whose name and value score enough together, without those inside others.

    Each pair gives its name a literal. A bare value that names an earlier or later constant
    stands for that constant's literals, so ``key = X`` makes the literal of ``X`` one of ``key``.
    """
    literals: dict[str, set[tuple[int, int]]] = {}
    aliases: list[tuple[str, str]] = []
    scores: dict[str, int] = {}
    for name, start, end, bare in _pairs(text):
        literals.setdefault(name, set()).add((start, end))
        if name not in scores:
            scores[name] = name_score(name)
        if bare and (value := _NAME.match(text, start)) and value.end() == end:
            aliases.append((name, value[0]))
    best: dict[tuple[int, int], int] = {}
    targets: dict[str, list[str]] = {}
    for name, value in aliases:
        if value in literals:
            targets.setdefault(name, []).append(value)
    seen: set[str] = set()
    for name in sorted(filter(scores.get, scores), key=scores.get, reverse=True):
        open_ = [name]
        while open_:
            current = open_.pop()
            if current not in seen:
                seen.add(current)
                best |= {span: scores[name] for span in literals[current] if span not in best}
                open_ += targets.get(current, ())
    starts: dict[int, list[int]] = {}
    for start, end in best:
        starts.setdefault(end, []).append(start)
    random = {(start, end): score for end, some in starts.items()
              for start, score in literal_scores(text, some, end)}
    found, reach = [], 0
    for start, end in sorted(best, key=lambda span: (span[0], -span[1])):
        if end > reach and best[start, end] + random[start, end] >= least_score:
            name = _NAME.match(text, start)
            if not name or name.end() != end or name[0] not in literals:
                found.append((start, end))
                reach = end
    return found


def _pairs(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Names with the start and end of their values, and whether these are bare.

    The search goes on at the start of each value, so pairs inside values are found as well, such
    as those of a log line, a URL or a connection string.
    """
    closing: set[int] = set()
    bare_end = -1
    for match in _ASSIGNED.finditer(text):
        start = match.end()
        if start in closing:
            continue
        if quoted := _QUOTED.match(text, start):
            span = quoted.span(quoted.lastindex)
            closing.add(span[1])
            yield match[1], *span, False
            continue
        if start > bare_end:
            bare_end = _BARE_END.search(text, start).start()
        if start < bare_end:
            yield match[1], start, bare_end, True


def name_score(name: str) -> int:
    """The highest score of a secret word in a name, whatever its case and separators."""
    plain = re.sub(r"[_.-]", "", name).lower()
    return max((NAME_SCORES[each] for each in _NAME_PART.findall(plain)), default=0)


def literal_scores(text: str, starts: list[int], end: int) -> Iterator[tuple[int, float]]:
    """How random the literals from each start to ``end`` look: their entropy in bits per character,
    less for plain words and numbers; 0 for short values, values with blanks and placeholders.

    Literals that share an end are read once, from the end on, so that a long run of pairs takes no
    longer than one value of its length."""
    starts = sorted(starts, reverse=True)
    whole = text[starts[-1]:end]
    fillers = [starts[-1] + each.start() for each in _PLACEHOLDER.finditer(whole)]
    blanks = [starts[-1] + each.start() for each in re.finditer(r"\s", whole)]
    last_barred = max(fillers[-1:] + blanks[-1:], default=-1)
    counts: Counter[str] = Counter()
    weight, digits, letters, at = 0.0, False, False, end
    for start in starts:
        if start <= last_barred:
            yield start, 0.0
            continue
        for char in reversed(text[start:at]):
            n = counts[char] = counts[char] + 1
            weight += n * math.log2(n) - (n - 1) * math.log2(max(n - 1, 1))
            digits, letters = digits or char.isdigit(), letters or char.isalpha()
        at = start
        size = end - start
        if size < 8 or text[start] in "$<%":
            yield start, 0.0
        else:
            entropy = round(math.log2(size) - weight / size, 9)
            yield start, entropy if digits and letters else entropy / 2


def find_secrets(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Secrets in every whole text as doc_id and ``secrets``, an array of kind, start, end and value.

    Kinds: ``assign`` is a secret word, a colon or equals sign and a value of 12 or more
    characters; ``access`` an access key id of 18 or more; ``hex`` a run of 16 or more lower-case
    hexadecimal digits; ``literal`` a literal that none of these holds and that is assigned,
    directly or through named constants, to a name that sounds secret and looks random. Places are
    code points, the end exclusive; ``value`` is where the secret itself begins. The array is in
    order of start and kind.

    One row per input row; a null or empty text has an empty array. Other columns are not read.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("value", pa.int32())]))
        for part in text_blocks(batches, BLOCK_BYTES):
            found = [[{"kind": KINDS[each.kind], "start": each.start, "end": each.end,
                       "value": each.value} for each in scan_text(text.decode("utf-8", "replace"))]
                     for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)],
                                             names=["doc_id", "secrets"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: int, "
                                 "end: int, value: int>>")


def redact_secrets(docs: DataFrame, text_column: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with ``mark`` in place of each secret value in the texts."""
    ship_package(docs.sparkSession)

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES, text_column):
            at = part.schema.get_field_index(text_column)
            texts = [None if text is None else redacted(text, mark)
                     for text in part.column(at).to_pylist()]
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema[at].type))

    return docs.mapInArrow(redact, docs.schema)


def redacted(text: str, mark: str) -> str:
    """The text with ``mark`` in place of each secret value; values that overlap get one mark."""
    parts, end = [], 0
    for start, stop in sorted((each.value, each.end) for each in scan_text(text)):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda each: each["kind"] == kind)


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda each: F.concat_ws(
        ":", each["kind"], each["start"], each["end"])), ",")


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of secrets of each known shape, a SHA-256 of their list, and the
    list of all secrets as kind:start:end."""
    found = find_secrets(read_table(spark, root, "documents"))
    shapes = F.filter("secrets", lambda each: each["kind"] != "literal")
    return found.select(
        "doc_id", *(F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(shapes), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
