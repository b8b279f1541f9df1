"""Column expressions: keyword matching, feed timestamps and name normalisation."""

from revertscope.functions.keywords import (
    SUMMARY_KEYWORDS,
    TAG_KEYWORDS,
    VANDALISM_KEYWORDS,
    first_matching_tag,
    tags_match,
    text_matches,
)
from revertscope.functions.names import normal_form
from revertscope.functions.timestamps import (
    epoch_micros,
    format_report_time,
    iso_week_monday,
    parse_feed_timestamp,
)

__all__ = [
    "SUMMARY_KEYWORDS",
    "TAG_KEYWORDS",
    "VANDALISM_KEYWORDS",
    "epoch_micros",
    "first_matching_tag",
    "format_report_time",
    "iso_week_monday",
    "normal_form",
    "parse_feed_timestamp",
    "tags_match",
    "text_matches",
]
