"""Column expressions over the words of a text. A word is a run without ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once per row, also where lambdas in the body use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words in order; none for null."""
    blanks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(blanks, " ", -1), "")


def shingle_hashes(found: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words in an array column; empty if there are fewer words."""
    each = F.transform(F.sequence(F.lit(0), F.size(found) - size), lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(size))))
    return F.when(F.size(found) >= size, each).otherwise(F.array().cast("array<bigint>"))
