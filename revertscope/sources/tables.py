"""Read the three landed tables with explicit schemas.

Reading by schema (never by inference) keeps every job's input typed the same
way whatever the files hold, and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revertscope import schemas

_SCHEMAS: dict[str, T.StructType] = {
    "recent_changes": schemas.RECENT_CHANGES,
    "rc_responses": schemas.RC_RESPONSES,
    "revert_events": schemas.REVERT_EVENTS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its known schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_recent_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "recent_changes")


def read_rc_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rc_responses")


def read_revert_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "revert_events")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw poll-response bodies landed one per file, in the ``rc_responses`` shape.

    ``path`` is a folder or glob. Each file is one body (``wholetext``), so
    files read in parallel and a body is never split. ``response_id`` is a
    64-bit hash of the file path, ``requested_at`` the file's modification
    time (as UTC wall-clock time); request parameters and the HTTP status are
    not known from a file and are NULL.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    return raw.select(
        F.xxhash64("_path").alias("response_id"),
        F.timestamp_add("MICROSECOND", F.unix_micros("_mtime"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "requested_at"
        ),
        F.lit(None).cast("int").alias("rclimit"),
        F.lit(None).cast("int").alias("rcnamespace"),
        F.lit(None).cast("int").alias("http_status"),
        "body",
    )
