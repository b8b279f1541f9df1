"""Table schemas and column lists shared by every job.

All timestamps are ``TIMESTAMP_NTZ`` values that hold UTC wall-clock time, which
is how the landed tables store them; jobs never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RECENT_CHANGES = T.StructType(
    [
        T.StructField("rcid", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("pageid", T.LongType()),
        T.StructField("revid", T.LongType()),
        T.StructField("old_revid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("bot", T.StringType()),
        T.StructField("minor", T.StringType()),
        T.StructField("anon", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RC_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("rclimit", T.IntegerType()),
        T.StructField("rcnamespace", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REVERT_EVENTS = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("revid", T.LongType()),
        T.StructField("old_revid", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("is_vandalism", T.BooleanType()),
        T.StructField("comment", T.StringType()),
    ]
)

# One element of ``query.recentchanges`` in a poll response. Flags are present
# as "" when set; hidden users and comments simply lack their key.
CHANGE_ELEMENT = T.StructType(
    [
        T.StructField("rcid", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("pageid", T.LongType()),
        T.StructField("revid", T.LongType()),
        T.StructField("old_revid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("bot", T.StringType()),
        T.StructField("minor", T.StringType()),
        T.StructField("anon", T.StringType()),
    ]
)

CHANGE_COLUMNS = [f.name for f in RECENT_CHANGES.fields]
HISTORY_COLUMNS = [f.name for f in REVERT_EVENTS.fields]

THREE_REVERT_CASES = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("last_revert_time", T.TimestampNTZType()),
        T.StructField("revert_count", T.LongType()),
    ]
)

MUTUAL_REVERT_CASES = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("user_a", T.StringType()),
        T.StructField("user_b", T.StringType()),
        T.StructField("reverts_user_a", T.LongType()),
        T.StructField("reverts_user_b", T.LongType()),
        T.StructField("last_interaction", T.TimestampNTZType()),
    ]
)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early when ``df`` lacks a column.

    Spark resolves a bare ``user`` to ``current_user()`` when no such column
    exists, which would silently give every row the OS account name.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; got {df.columns}")


def as_history(df: DataFrame) -> DataFrame:
    """Select and cast the seven revert-history columns by name."""
    require_columns(df, HISTORY_COLUMNS, "revert history")
    return df.select(
        [df[f.name].cast(f.dataType).alias(f.name) for f in REVERT_EVENTS.fields]
    )
