"""Bitmaps of hashed keys: a broadcast of bounded size that rules out keys without losing any."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one row of a bitmap, as many as ``bitmap_construct_agg`` makes.
ROW_BITS = 1 << 15


def slot_row(slot: Column) -> Column:
    return F.shiftright(slot, 15)


def mark_slots(slots: DataFrame) -> DataFrame:
    """The bitmap of the column ``slot`` (0 to the bitmap's size, exclusive) as rows of slot_row and
    bits; each row has 4 KB, so 2**27 slots take 16 MB at most."""
    return slots.groupBy(slot_row(F.col("slot")).alias("slot_row")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(ROW_BITS - 1)).alias("bits"))


def is_marked(bits: Column, slot: Column) -> Column:
    """Whether a slot is set in the bits of its row; a missing row has none set."""
    byte = F.substring(bits, F.shiftright(slot.bitwiseAND(ROW_BITS - 1), 3).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]),
                        slot.bitwiseAND(7).cast("int") + 1)
    return F.coalesce(value.bitwiseAND(mask) != 0, F.lit(False))


def collect_bitmap(slots: DataFrame, n_slots: int) -> np.ndarray:
    """The bitmap of the column ``slot`` as bytes, for workers that look slots up themselves."""
    found = np.zeros((-(-n_slots // ROW_BITS), ROW_BITS // 8), np.uint8)
    for row in mark_slots(slots).toLocalIterator():
        found[row.slot_row] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
