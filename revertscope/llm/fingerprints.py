"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. The top bits of the hash name one of 256
bins, and each bin keeps its smallest hash. An empty bin copies a full one, which
it finds by hashing its own number again and again, so that two texts with the
same full bins choose alike and different bins choose independently. Only the low
bits of each value are stored; likeness is corrected for the matches by chance
which that causes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revertscope.llm.words import let, shingle_hashes, words

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Low-order bits kept per bin: one hexadecimal digit.
KEPT_BITS = 4
#: Full bins are looked for this often before all of them are compared.
PROBES = 24


def _bin(h: Column) -> Column:
    """Ascending with the (signed) hash."""
    return F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2


def _slots(ordered: Column) -> Column:
    """The least of the sorted hashes in each bin, null where a bin is empty."""

    def spread(least: Column) -> Column:
        empty = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n)
        after = lambda i: F.coalesce(_bin(F.get(least, i + 1)), F.lit(BINS))
        own = F.transform(least, lambda h, i: F.concat(F.array(h), empty(after(i) - _bin(h) - 1)))
        return F.concat(empty(_bin(F.get(least, F.lit(0)))), F.flatten(own))

    first = F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))
    return let(first, spread)


def _filled(slots: Column) -> Column:
    """Empty bins take the value of the first full bin on their own sequence of hashed bins."""

    def least_of_all(j: Column) -> Column:
        pairs = F.transform(slots, lambda h, b: F.when(h.isNotNull(), F.struct(F.xxhash64(j, b).alias("rank"), h.alias("h"))))
        return F.array_min(pairs)["h"]

    def probe(j: Column, k: int) -> Column:
        return F.get(slots, F.xxhash64(j, F.lit(k)).bitwiseAND(BINS - 1).cast("int"))

    return F.transform(slots, lambda h, j: F.coalesce(h, *(probe(j, k) for k in range(PROBES)), least_of_all(j)))


def fingerprint(text: Column) -> Column:
    """An array of 256 numbers from 0 to 15; equal texts have equal ones.

    A text with one to four words has one shingle. A null text, or one without
    words, has an empty array.
    """

    def hashes(found: Column) -> Column:
        return F.when(F.size(found) >= SHINGLE, shingle_hashes(found, SHINGLE)).otherwise(F.array(F.xxhash64(found)))

    def bits(found: Column) -> Column:
        slots = let(let(F.sort_array(hashes(found)), _slots), _filled)
        return F.transform(slots, lambda h: h.bitwiseAND((1 << KEPT_BITS) - 1).cast("tinyint"))

    return let(words(F.lower(text)), lambda found: F.when(F.size(found) > 0, bits(found)).otherwise(F.array().cast("array<tinyint>")))


def packed(bins: Column) -> Column:
    """A fingerprint as text, one hexadecimal digit per bin."""
    return F.array_join(F.transform(bins, lambda b: F.lower(F.hex(b))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles of two fingerprinted texts, from 0 to 1.

    Texts without words are alike among each other and unlike all others.
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    chance = 2.0**-KEPT_BITS
    estimate = F.greatest((same - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)
