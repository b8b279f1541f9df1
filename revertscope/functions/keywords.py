"""Keyword matching used to classify edits as reverts and vandalism clean-ups.

Matching lower-cases the text (Unicode, as Spark's ``lower``) and tests plain
substring containment with no word boundaries, so ``survey`` contains ``rv``.
Keywords themselves are used as given. NULL or empty text matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keyword sets of the revert classifier, in their documented order.
# Change tags that mark a revert.
TAG_KEYWORDS: tuple[str, ...] = ("mw-rollback", "mw-undo", "mw-reverted", "rollback", "revert")
# Edit-summary words that mark a revert.
SUMMARY_KEYWORDS: tuple[str, ...] = ("revert", "reverted", "undo", "undid", "rv", "restore", "restored")
# Edit-summary words that mark the revert as a vandalism clean-up.
VANDALISM_KEYWORDS: tuple[str, ...] = (
    "vandal",
    "vandalism",
    "rvv",
    "reverted vandalism",
    "undo vandalism",
    "test edit",
    "spam",
)

# Joins tag lists into one string for matching; no keyword contains it, so a
# substring hit always lies inside a single tag.
_TAG_SEPARATOR = "\u0001"


def _any_contains(lowered: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(False)
    out = None
    for k in keywords:
        if _TAG_SEPARATOR in k:
            raise ValueError(f"keyword {k!r} contains a control character")
        hit = lowered.contains(F.lit(k))
        out = hit if out is None else (out | hit)
    return out


def text_matches(text: Column, keywords: Sequence[str]) -> Column:
    """True when the lower-cased ``text`` contains any keyword; never NULL."""
    return _any_contains(F.lower(F.coalesce(text, F.lit(""))), keywords)


def tags_match(tags: Column, keywords: Sequence[str]) -> Column:
    """True when some tag, lower-cased, contains any keyword; never NULL.

    A NULL list and NULL elements match nothing. The list is joined into one
    string so the test stays a code-generated string scan instead of a lambda
    over the array.
    """
    joined = F.lower(F.coalesce(F.array_join(tags, _TAG_SEPARATOR), F.lit("")))
    return _any_contains(joined, keywords)


def first_matching_tag(tags: Column, keywords: Sequence[str]) -> Column:
    """The first tag in list order that matches, as given, else NULL."""
    if not keywords:
        return F.lit(None).cast("string")
    hits = F.filter(
        F.coalesce(tags, F.array().cast("array<string>")),
        lambda t: F.coalesce(_any_contains(F.lower(t), keywords), F.lit(False)),
    )
    return F.get(hits, 0)
