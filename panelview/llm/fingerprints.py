"""Document fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints are arrays of ascending hashes and every function here is a
column expression. The fingerprint of a whole is the merge of its parts'
fingerprints, and two of them estimate how much their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one run, and a null or blank one has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - width)
        return F.when(
            F.size(h) >= width, F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + n) for n in range(width)]))
        ).otherwise(F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))

    # The one-element array names the word hashes, so that they are computed once and not for every run.
    return F.get(F.transform(F.array(hashed), runs), F.lit(0))


def fingerprint(text: Column, width: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending. Texts with equal words have equal fingerprints."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, width))), 1, size)


def merged(one: Column, other: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts taken together (without the shingles that run over their border)."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def shingle_count(print_: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reached = (F.element_at(print_, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(print_) < size, F.size(print_).cast("double")).otherwise((size - 1) / reached)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles in all shingles of both texts, 0 to 1; 1 for two empty ones."""
    whole = merged(one, other, size)
    common = F.size(F.array_intersect(F.array_intersect(one, other), whole))
    return F.when(one == other, F.lit(1.0)).otherwise(common / F.size(whole))


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1; 1 where the first has none."""
    together = shingle_count(merged(one, other, size), size)
    share = resemblance(one, other, size) * together / shingle_count(one, size)
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(print_: Column) -> Column:
    """The fingerprint as a string of 16 hex digits a hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.hex(h), 16, "0")), "")
