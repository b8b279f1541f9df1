"""Normal form of titles and editor names, for finding spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(name: Column) -> Column:
    """Underscores become spaces, surrounding white space (any Unicode kind) goes, then lower-case."""
    spaced = F.translate(name, "_", " ")
    trimmed = F.regexp_replace(spaced, r"(?U)^\s+|\s+\z", "")
    return F.lower(trimmed)
