"""Fingerprints of texts: the smallest hashes of their word shingles.

Such a bottom-k sketch estimates how alike two texts are, how much of one is in
the other, and how many shingles a text has.  Sketches of parts merge into the
sketch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.llm.text import WORD

#: Words of a shingle, and hashes of a sketch.
SHINGLE, SIZE = 5, 128
_HASHES = float(1 << 64)


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending.

    Fewer words than a shingle count as one; a text that is null or has no words
    has an empty sketch.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))

    def shingles(hashes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0)))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(runs, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)])))

    # A one-element array lets the hashes of the words be named and computed once.
    hashed = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    found = F.flatten(F.transform(hashed, shingles))
    return F.slice(F.array_sort(F.array_distinct(found)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while they fit the sketch."""
    share = (F.element_at(a, -1).cast("double") + _HASHES / 2) / _HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The whole sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
