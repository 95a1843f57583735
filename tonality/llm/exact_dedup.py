"""Equal texts, told apart by length, then by a hash of their beginning, then by a hash of all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.bitmaps import is_marked, mark_slots, slot_row
from tonality.sources.tables import read_table
from tonality.sources.workspace import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters at the beginning of a text that are hashed to tell texts of one length apart.
HEAD = 64
#: Bits of the bitmap of lengths and beginnings that several texts share.
SLOTS = 1 << 27
#: A group with more than this share of all rows is looked up without a shuffle; fewer than
#: 1 / LARGE groups can be so large.
LARGE = 0.001


def lower_ascii(text: Column | str) -> Column:
    """The text with A-Z in lower case and all else unchanged; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())


def group_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      carry: tuple[Column, ...] = (), slots: int = SLOTS) -> DataFrame:
    """Groups rows whose texts are identical after lower-casing A-Z.

    Texts are refined step by step. Lower-casing keeps a text's length in bytes, so the first read
    groups rows by length and by a hash of the first characters. Only texts whose length and
    beginning occur again are then hashed as a whole, with SHA-256, and grouped by that. The
    repeated lengths and beginnings reach the second read as a bitmap of ``slots`` bits: two of them
    in one slot only cause a text to be hashed in vain.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the group), group_size and
    kept, true for one row of each group, followed by the columns ``carry``, which are computed from
    the input row. A null text counts as empty. Rows may repeat an id or lack it: one of the rows with
    ``keep_id`` is kept, and a group without any id keeps one row, with a null ``keep_id``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    length, head = F.octet_length(text), F.xxhash64(lower_ascii(F.substring(text, 1, HEAD)))
    sizes = docs.groupBy(length.alias("length"), head.alias("head")).count().where("count > 1")
    slot = F.pmod(F.xxhash64("length", "head"), F.lit(slots))
    repeated = mark_slots(sizes.select(slot.alias("slot")))

    row = F.struct(F.col(id_column).cast("long").alias("doc_id"), *carry).alias("row")
    rows = docs.select(row, text.alias("text"), length.alias("length"), head.alias("head"))
    rows = rows.withColumn("slot", slot).withColumn("slot_row", slot_row(F.col("slot")))
    hashed = rows.join(F.broadcast(repeated), "slot_row", "left").select(
        "row", F.when(is_marked(F.col("bits"), F.col("slot")),
                      F.sha2(lower_ascii("text"), 256)).alias("digest"))
    hashed = materialize(hashed.select(
        "*", F.struct("row.doc_id", F.monotonically_increasing_id().alias("place")).alias("key")),
        "hashed-texts")

    groups = materialize(hashed.where("digest is not null").groupBy("digest").agg(
        F.max("key").alias("last"), F.count("*").alias("group_size")).where("group_size > 1"),
        "equal-texts")
    large = groups.where(F.col("group_size") > LARGE * hashed.count())
    alone = hashed.where("digest is null").select(
        "row", "key", F.col("key").alias("last"), F.lit(1).cast("long").alias("group_size"))
    found = hashed.where("digest is not null").join(F.broadcast(large), "digest", "left")
    others = found.where("group_size is null").select("row", "key", "digest").join(
        groups, "digest", "left").select("row", "key", F.coalesce("last", "key").alias("last"),
                                         F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return alone.unionByName(found.where("group_size is not null").drop("digest")).unionByName(
        others).select("row.doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
                       (F.col("key.place") == F.col("last.place")).alias("kept"),
                       *(F.col("row").getField(name).alias(name) for name in _names(docs, carry)))


def _names(docs: DataFrame, carry: tuple[Column, ...]) -> list[str]:
    return docs.select(*carry).columns if carry else []


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row, with all its columns, of each group of equal texts; see ``group_equal_texts``."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")
    return group_equal_texts(docs, id_column, text_column, (whole,)).where("kept").select(
        "document.*")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the document that stays of those with an equal text, their number, and the
    SHA-256 of the lower-cased text."""
    digest = F.sha2(lower_ascii("text"), 256).alias("text_sha256")
    return group_equal_texts(read_table(spark, root, "documents"), carry=(digest,))
