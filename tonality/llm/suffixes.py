"""Suffix sorting with numpy: buckets of equal prefixes, refined until they tell suffixes apart."""

from __future__ import annotations

import numpy as np

from tonality.llm.blocks import run_starts


def refine(bucket: np.ndarray, members: np.ndarray,
           later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the buckets of ``members`` by ``later``, one number per member.

    A bucket's number is the rank of its first member, so a split leaves all other buckets as
    they are. ``bucket`` is updated in place. Returns the members in their new order and marks
    those that are now alone in a bucket.
    """
    if not len(members):
        return members, np.zeros(0, bool)
    keys = bucket[members] * (int(later.max()) + 1) + later
    order = np.argsort(keys)
    members, fresh = members[order], run_starts(keys[order])
    before = bucket[members]
    place = np.arange(len(members))
    shift = (np.maximum.accumulate(np.where(fresh, place, 0))
             - np.maximum.accumulate(np.where(run_starts(before), place, 0)))
    bucket[members] = before + shift
    return members, fresh & np.append(fresh[1:], True)


def longest_repeats(symbols: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string that starts there and occurs again.

    ``symbols`` holds several texts in a row that share no symbol number; ``room`` is the number
    of symbols from each position to the end of its text. The suffix array is built by prefix
    doubling. Its longest common prefixes follow from the bucket numbers of every doubling:
    equal numbers at depth h mean h equal symbols. A position's longest repeat is the deeper of
    the two prefix intervals that it shares with its neighbours in the suffix array.
    """
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    bucket = np.zeros(n, np.int64)
    members, alone = refine(bucket, np.arange(n), symbols)
    depths, depth = [bucket.astype(np.int32)], 1
    members = members[~alone]
    while len(members):
        follows = np.minimum(members + depth, n - 1)
        later = np.where(room[members] > depth, bucket[follows] + 1, 0)
        members, alone = refine(bucket, members, later)
        members = members[~alone]
        depths.append(bucket.astype(np.int32))
        depth *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[bucket] = np.arange(n)
    pairs = np.flatnonzero(depths[0][suffixes[:-1]] == depths[0][suffixes[1:]])
    left, right = suffixes[pairs], suffixes[pairs + 1]
    shared = np.zeros(len(pairs), np.int64)
    for level in range(len(depths) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.minimum(room[left], room[right]) > shared
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        shared += np.where(inside & (depths[level][a] == depths[level][b]), 1 << level, 0)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest
