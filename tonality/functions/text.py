"""Text columns: normalisation and raw length.

Cleaning follows one rule: lower-case with full Unicode rules, delete every character that is
neither ``a``-``z`` nor white space, collapse each run of white space to one space, and trim.
Characters are deleted, not replaced, so ``don't`` gives ``dont`` and ``cafe`` with an accent
gives ``caf``. Lower-casing comes first, so the dotted capital I and the Kelvin sign survive as
``i`` and ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() understands it. Java's \s misses most of these, so the
# class is spelt out: tab to carriage return, the four information separators and space, next
# line, no-break space, ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_OTHER_ASCII = "".join(c for c in map(chr, range(128)) if not (c.isspace() or "a" <= c <= "z"))


def normalize_text(text: Column | str) -> Column:
    """Lower-case ASCII words separated by single spaces; null stays null, nothing left gives ''.

    Characters are mapped one by one, as a pattern that matches at every word is several times slower."""
    col = F.col(text) if isinstance(text, str) else text
    # White space becomes a space; what has no counterpart is deleted.
    kept = F.translate(F.lower(col), _WHITESPACE + _OTHER_ASCII, " " * len(_WHITESPACE))
    kept = F.regexp_replace(kept, r"[^\x00-\x7F]+", "")
    # Only letters and spaces are left, so "<>" can stand for a space while runs are joined.
    for old, new in ((" ", "<>"), ("><", ""), ("<>", " ")):
        kept = F.replace(kept, F.lit(old), F.lit(new))
    return F.trim(kept)


def text_length(text: Column | str) -> Column:
    """Unicode code points of the raw text (an emoji counts 1, CR LF counts 2); null for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.length(col).cast("int")
