"""Timestamp parsing and rendering for the feed and the report.

Everything works on ``TIMESTAMP_NTZ`` holding UTC wall-clock time, so results do
not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only timestamp form the feed promises: 20 characters, yyyy-MM-ddTHH:mm:ssZ.
FEED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_feed_timestamp(text: Column) -> Column:
    """The UTC instant named by feed text, or NULL when the text is unusable.

    Only the exact form ``yyyy-MM-ddTHH:mm:ssZ`` naming a real calendar instant
    is accepted: blanks, a space for ``T``, a missing ``Z``, epoch digits, other
    date forms, impossible dates and hours (``2024-02-30``, ``25:61``) and second
    60 all give NULL.
    """
    well_formed = text.rlike(FEED_TIMESTAMP_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    second = part(18, 2)
    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second
    )
    return F.when(well_formed & (second < 60), made)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def format_report_time(ts: Column) -> Column:
    """Render as ``yyyy-MM-dd HH:mm:ss (UTC)``, fractions dropped; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss '(UTC)'")


def iso_week_monday(ts: Column) -> Column:
    """The Monday (a DATE) of the ISO week holding ``ts``.

    Built from the calendar date (``dayofweek``: Sunday 1 ... Saturday 7), so it
    never passes through the session time zone.
    """
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its hour, as TIMESTAMP_NTZ, without time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive UTC datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
