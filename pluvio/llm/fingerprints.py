"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph (a line of text) is hashed to a wide vector and a document's
fingerprint is the sum of its paragraphs' vectors, each component modulo a power
of two. So the order of paragraphs does not matter, equal multisets of paragraphs
have equal fingerprints, and a paragraph can be added to or taken from a fingerprint
without the rest of the text.

A vector has two parts. `EXACT` components of 32 bits hash the paragraph as a whole
and settle equality. The others count hash bits of its short word groups, three 20-bit
counters to a number; from those the share of groups that two documents have in
common can be estimated. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 8
ROWS = 21  # numbers that hold three counters each: 63 counters, one for each bit of a group's hash
WIDTH = EXACT + ROWS + 1  # the last component counts the groups
_LOW = (1 << 32) - 1
_ONES = 1 | 1 << 21 | 1 << 42
_KEPT = [_LOW] * EXACT + [((1 << 20) - 1) * _ONES] * ROWS + [_LOW]  # the bits that each component is kept to
_ABOVE = [1 << 32] * EXACT + [(1 << 20) * _ONES] * ROWS + [1 << 32]  # what each may borrow on subtraction
# Up to four words of one line, ended early by a sentence's end; parts of 16 characters stand in for words without end.
GROUP = r"(?:[^\s.!?]{1,16}[^\S\n]+){0,3}\S{1,16}"


def _wrapped(total: Column) -> Column:
    """Each component modulo its power of two."""
    return F.zip_with(total, F.lit(_KEPT), lambda x, kept: x.bitwiseAND(kept))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as an array of longs. Null counts as empty; an empty text is one empty paragraph."""
    some = F.coalesce(text, F.lit(""))
    halves = EXACT // 2
    paragraphs = F.transform(F.split(some, "\n"), lambda p: F.array(*[F.xxhash64(p, F.lit(i)) for i in range(halves)]))
    zero = F.lit(0).cast("long")

    def add_paragraph(total: Column, h: Column) -> Column:
        parts = [x for i in range(halves) for x in (h[i].bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(h[i], 32))]
        return F.array(*[(total[i] + x).bitwiseAND(F.lit(_LOW)) for i, x in enumerate(parts)])

    def add_group(total: Column, h: Column) -> Column:
        counted = [(total[i] + F.shiftright(h, i).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_KEPT[EXACT])) for i in range(ROWS)]
        return F.array(*counted, (total[ROWS] + 1).bitwiseAND(F.lit(_LOW)))

    exact = F.aggregate(paragraphs, F.array(*[zero] * EXACT), add_paragraph)
    groups = F.transform(F.regexp_extract_all(some, F.lit(GROUP), F.lit(0)), lambda g: F.xxhash64(g))
    return F.concat(exact, F.aggregate(groups, F.array(*[zero] * (ROWS + 1)), add_group))


def with_paragraphs(total: Column, added: Column) -> Column:
    """The fingerprint of a text with the paragraphs of another fingerprint added."""
    return _wrapped(F.zip_with(total, added, lambda x, y: x + y))


def without_paragraphs(total: Column, removed: Column) -> Column:
    """The fingerprint of a text with the paragraphs of another fingerprint, which it has, taken out."""
    return _wrapped(F.zip_with(F.zip_with(total, F.lit(_ABOVE), lambda x, above: x + above), removed, lambda x, y: x - y))


def as_text(total: Column) -> Column:
    """A fingerprint as a hexadecimal string."""
    return F.lower(F.array_join(F.transform(total, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word groups in common, from 0 to 1; exactly 1 for equal fingerprints.

    Counter minus half the number of groups behaves like a random projection of the
    multiset of groups, so dot products estimate the size of intersections. The standard
    error is about 0.13.
    """

    def centred(counters: Column, at: int, n: Column) -> Column:
        """Twice one counter less the number of groups, whichever way the counter has wrapped around."""
        apart = 2.0 * F.shiftright(counters, at).bitwiseAND(F.lit((1 << 20) - 1)) - n
        return apart - F.rint(apart / (1 << 21)) * (1 << 21)

    def dot(x: Column, y: Column) -> Column:
        n, m = x[WIDTH - 1], y[WIDTH - 1]
        terms = F.zip_with(F.slice(x, EXACT + 1, ROWS), F.slice(y, EXACT + 1, ROWS), lambda p, q: sum(centred(p, s, n) * centred(q, s, m) for s in (0, 21, 42)))
        return F.aggregate(terms, F.lit(0.0), lambda t, v: t + v)

    largest = F.greatest(dot(a, a), dot(b, b))
    return F.when(a == b, 1.0).when(largest > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / largest))).otherwise(0.0)
