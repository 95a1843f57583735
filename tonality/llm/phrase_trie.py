"""A HAT-trie of phrases: word ids lead to hash tables, which burst into one per next word."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a word id in a key.
WORD = 4


class _Node(dict):
    """Leads from a word id to a hash table of the phrases' rests, or to another node."""


class PhraseTrie:
    """Counts phrases, given as word ids of four bytes each.

    The trie is shallow. A phrase is looked up by its first word in a hash table of its rest; a table
    with more than ``burst`` entries is replaced by a node with one table for each next word, down to
    ``depth`` words. A phrase that ends at a node has the empty word there.
    """

    def __init__(self, burst: int = 4096, depth: int = 3) -> None:
        self.burst, self.depth = burst, depth
        self.root, self.sizes, self.entries = _Node(), {}, 0

    def add(self, phrase: bytes, count: int) -> None:
        node, at = self.root, 0
        while type(node) is _Node:
            above, word = node, phrase[at:at + WORD]
            at += WORD
            node = above.get(word)
            if node is None:
                node = above[word] = {}
        rest = phrase[at:]
        if rest in node:
            node[rest] += count
            return
        node[rest] = count
        first = phrase[:WORD]
        self.sizes[first] = self.sizes.get(first, 0) + 1
        self.entries += 1
        if len(node) > self.burst and at < self.depth * WORD:
            above[word] = _burst(node)

    def take_largest(self, leave: int) -> Iterator[tuple[bytes, list[tuple[bytes, int]]]]:
        """Removes whole subtrees, the largest first, until at most ``leave`` phrases are left.
        Returns the first word of each with its phrases and counts."""
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.entries <= leave:
                return
            self.entries -= self.sizes.pop(first)
            yield first, list(_phrases(self.root.pop(first), first))


def _burst(table: dict[bytes, int]) -> _Node:
    node = _Node()
    for rest, count in table.items():
        node.setdefault(rest[:WORD], {})[rest[WORD:]] = count
    return node


def _phrases(node: dict, prefix: bytes) -> Iterator[tuple[bytes, int]]:
    for rest, below in node.items():
        if type(node) is _Node:
            yield from _phrases(below, prefix + rest)
        else:
            yield prefix + rest, below
