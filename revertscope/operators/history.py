"""Detectors over the stored revert history: bursts and the three-revert rule.

Input is a frame with the seven revert-history columns. Keys are
``(article, user)`` as stored; a NULL article or user is a value of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertscope import schemas
from revertscope.functions.timestamps import epoch_micros, ntz_literal
from revertscope.operators.timeline import interval_micros, rolling_count, sequence_in_key

KEYS = ("article", "user")
DEFAULT_GAP_MINUTES = 5
DEFAULT_WINDOW_HOURS = 24
DEFAULT_MIN_REVERTS = 3


def countable_reverts(history: DataFrame) -> DataFrame:
    """Reverts that count against editors: not vandalism clean-ups, and dated.

    A NULL vandalism flag is dropped too. Repeated rows are kept, so a revert
    stored twice counts twice.
    """
    h = schemas.as_history(history)
    return h.where((h["is_vandalism"] == F.lit(False)) & h["timestamp"].isNotNull())


def previous_revert(countable: DataFrame) -> DataFrame:
    """Each countable revert with the time of the key's previous one."""
    seq = sequence_in_key(countable.select("article", "user", "revid", "timestamp"), KEYS, "timestamp", ["revid"])
    return seq.select("article", "user", "revid", "timestamp", F.col("prev_timestamp"))


def session_ids(countable: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Number each key's revert bursts; a gap over ``gap_minutes`` starts a new one.

    The gap is measured from the previous revert, so bursts chain and can last
    longer than the gap. Other editors' reverts never split a burst.
    """
    seq = sequence_in_key(
        countable.select("article", "user", "revid", "timestamp"),
        KEYS,
        "timestamp",
        ["revid"],
        gap_micros=interval_micros(gap_minutes, "minutes"),
    )
    return seq.select("article", "user", "revid", "timestamp", "new_group", "group_id")


def consolidate_reverts(countable: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One action per burst: its first revert time and its number of rows.

    Law: the raw counts sum to the number of countable rows.
    """
    sessions = session_ids(countable, gap_minutes)
    return (
        sessions.groupBy("article", "user", "group_id")
        .agg(F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("raw_revert_count"))
        .select("article", "user", "timestamp", "raw_revert_count")
    )


def order_consolidated(actions: DataFrame) -> DataFrame:
    return actions.orderBy("timestamp", "article", "user")


def rolling_revert_count(countable: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """For each countable revert, the key's reverts in ``[t - window, t]``."""
    df = countable.select("article", "user", "revid", "timestamp")
    out = rolling_count(df, KEYS, "timestamp", interval_micros(window_hours, "hours"), name="revert_count_24h")
    return out.select("article", "user", "revid", "timestamp", "revert_count_24h")


def _cases_from_rolling(rolling: DataFrame, count_col: str, min_reverts: int) -> DataFrame:
    return (
        rolling.groupBy("article", "user")
        .agg(F.max("timestamp").alias("last_revert_time"), F.max(count_col).alias("revert_count"))
        .where(F.col("revert_count") >= F.lit(min_reverts))
        .select("article", "user", "last_revert_time", F.col("revert_count").cast("long"))
    )


def order_three_revert(cases: DataFrame) -> DataFrame:
    return cases.orderBy(F.col("last_revert_time").desc(), "article", "user")


def three_revert_cases(
    countable: DataFrame,
    min_reverts: int = DEFAULT_MIN_REVERTS,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Keys whose largest 24-hour revert count reaches ``min_reverts``.

    Raw reverts count, bursts are not consolidated, and ``last_revert_time`` is
    the key's latest revert ever, so cases never expire and separate episodes
    form one row.
    """
    rolling = rolling_revert_count(countable, window_hours)
    return _cases_from_rolling(rolling, "revert_count_24h", min_reverts)


def three_revert_evidence(
    countable: DataFrame,
    min_reverts: int = DEFAULT_MIN_REVERTS,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """The reverts behind each three-revert case: those of the latest window that holds ``revert_count`` of them.

    Cases meet reverts by key and time bucket, so a busy editor's history is not gathered in one task.
    """
    window = interval_micros(window_hours, "hours")
    peak = F.max(F.struct("revert_count_24h", "timestamp")).alias("peak")
    peaks = rolling_revert_count(countable, window_hours).groupBy("article", "user").agg(peak)
    end = epoch_micros(F.col("peak.timestamp"))
    last = F.floor(end / window)
    peaks = peaks.where(F.col("peak.revert_count_24h") >= min_reverts).select(
        F.col("article").alias("_article"), F.col("user").alias("_user"), end.alias("_end"), F.explode(F.array(last - 1, last)).alias("_bucket")
    )
    at = epoch_micros(F.col("timestamp"))
    same_key = F.col("article").eqNullSafe(F.col("_article")) & F.col("user").eqNullSafe(F.col("_user"))
    in_window = (F.floor(at / window) == F.col("_bucket")) & at.between(F.col("_end") - window, F.col("_end"))
    return countable.join(peaks, same_key & in_window, "left_semi")


def revert_peaks(countable: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Every key's largest count within the window and its latest revert, below the limit as well."""
    return three_revert_cases(countable, 1, window_hours)


def raised_peaks(peaks: DataFrame, near: DataFrame, fresh: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """The peaks of the keys in ``fresh`` after these reverts were added, from the peaks before.

    ``near`` are countable reverts, the new ones among them, that include everything of these keys within
    the window of a new one. A new revert raises only counts up to one window after
    it, and those see all their reverts in ``near``. Other counts over ``near`` can only be
    too low, so the greatest of old and new is right, and adding reverts again changes nothing.
    """
    keys = fresh.select(F.col("article").alias("_article"), F.col("user").alias("_user")).distinct()
    touched = lambda rows: rows.join(keys, rows["article"].eqNullSafe(keys["_article"]) & rows["user"].eqNullSafe(keys["_user"]), "left_semi")
    either = touched(peaks).unionByName(revert_peaks(touched(near), window_hours))
    return either.groupBy("article", "user").agg(F.max("last_revert_time").alias("last_revert_time"), F.max("revert_count").alias("revert_count"))


def three_revert_cases_consolidated(
    countable: DataFrame,
    min_reverts: int = DEFAULT_MIN_REVERTS,
    window_hours: float = DEFAULT_WINDOW_HOURS,
    gap_minutes: float = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Three-revert cases where each burst counts once, at its first revert's time."""
    actions = consolidate_reverts(countable, gap_minutes)
    rolling = rolling_count(
        actions.select("article", "user", "timestamp"),
        KEYS,
        "timestamp",
        interval_micros(window_hours, "hours"),
        name="actions_24h",
    )
    return _cases_from_rolling(rolling, "actions_24h", min_reverts)


def current_three_revert_cases(
    countable: DataFrame,
    as_of: dt.datetime | None = None,
    min_reverts: int = DEFAULT_MIN_REVERTS,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Keys with at least ``min_reverts`` reverts in ``[as_of - window, as_of]``.

    ``as_of`` defaults to the latest countable timestamp. The time range is a
    plain filter, so it reaches the Parquet scan (and date partitions).
    """
    if as_of is None:
        as_of = countable.agg(F.max("timestamp")).first()[0]
    if as_of is None:
        return countable.sparkSession.createDataFrame(
            [], "article string, user string, revert_count bigint, last_revert_time timestamp_ntz"
        )
    start = as_of - dt.timedelta(hours=window_hours)
    ts = F.col("timestamp")
    recent = countable.where((ts >= ntz_literal(start)) & (ts <= ntz_literal(as_of)))
    return (
        recent.groupBy("article", "user")
        .agg(F.count(F.lit(1)).alias("revert_count"), F.max("timestamp").alias("last_revert_time"))
        .where(F.col("revert_count") >= F.lit(min_reverts))
    )


# DuckDB statements that state what the detectors above return, over a view
# named revert_events. Used as independent checks of the Spark plans.
COUNTABLE_REVERTS_SQL = """
SELECT * FROM revert_events WHERE is_vandalism = FALSE AND timestamp IS NOT NULL
"""

PREVIOUS_REVERT_SQL = f"""
SELECT article, "user", revid, timestamp,
       LAG(timestamp) OVER (PARTITION BY article, "user" ORDER BY timestamp, revid) AS prev_timestamp
FROM ({COUNTABLE_REVERTS_SQL})
"""

SESSION_IDS_SQL = f"""
WITH p AS ({PREVIOUS_REVERT_SQL}),
g AS (
  SELECT *, CASE WHEN prev_timestamp IS NULL OR timestamp - prev_timestamp > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS new_group
  FROM p
)
SELECT article, "user", revid, timestamp, new_group,
       CAST(SUM(new_group) OVER (PARTITION BY article, "user" ORDER BY timestamp, revid
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS group_id
FROM g
"""

CONSOLIDATE_REVERTS_SQL = f"""
SELECT article, "user", MIN(timestamp) AS timestamp, COUNT(*) AS raw_revert_count
FROM ({SESSION_IDS_SQL})
GROUP BY article, "user", group_id
"""

# The 24-hour count written as a correlated count, a different method from the
# windowed plan it checks.
ROLLING_REVERT_COUNT_SQL = f"""
WITH c AS ({COUNTABLE_REVERTS_SQL})
SELECT a.article, a."user", a.revid, a.timestamp,
       (SELECT COUNT(*) FROM c b
        WHERE b.article IS NOT DISTINCT FROM a.article AND b."user" IS NOT DISTINCT FROM a."user"
          AND b.timestamp BETWEEN a.timestamp - INTERVAL 24 HOUR AND a.timestamp) AS revert_count_24h
FROM c a
"""

THREE_REVERT_CASES_SQL = f"""
SELECT article, "user", MAX(timestamp) AS last_revert_time, MAX(revert_count_24h) AS revert_count
FROM ({ROLLING_REVERT_COUNT_SQL})
GROUP BY article, "user"
HAVING MAX(revert_count_24h) >= 3
"""


def three_revert_cases_sql(source: str) -> str:
    """The three-revert statement over any relation with the history columns."""
    return THREE_REVERT_CASES_SQL.replace("FROM revert_events", f"FROM ({source})")


CONSOLIDATED_BURST_HISTOGRAM_SQL = f"""
SELECT raw_revert_count, COUNT(*) AS actions, COUNT(*) * raw_revert_count AS reverts
FROM ({CONSOLIDATE_REVERTS_SQL}) GROUP BY raw_revert_count
"""

REVERT_GAP_HISTOGRAM_SQL = f"""
WITH g AS (SELECT (epoch_us(timestamp) - epoch_us(prev_timestamp)) / 1000000.0 AS gap
           FROM ({PREVIOUS_REVERT_SQL}) WHERE prev_timestamp IS NOT NULL)
SELECT CASE WHEN gap = 0 THEN '0' WHEN gap <= 300 THEN '<=5m' WHEN gap <= 3600 THEN '<=1h'
            WHEN gap <= 86400 THEN '<=24h' WHEN gap <= 604800 THEN '<=7d' ELSE '>7d' END AS bucket,
       COUNT(*) AS gaps
FROM g GROUP BY 1
"""

THREE_REVERT_CASES_CONSOLIDATED_SQL = f"""
WITH a AS ({CONSOLIDATE_REVERTS_SQL}),
r AS (
  SELECT x.article, x."user", x.timestamp,
         (SELECT COUNT(*) FROM a y
          WHERE y.article IS NOT DISTINCT FROM x.article AND y."user" IS NOT DISTINCT FROM x."user"
            AND y.timestamp BETWEEN x.timestamp - INTERVAL 24 HOUR AND x.timestamp) AS n
  FROM a x
)
SELECT article, "user", MAX(timestamp) AS last_revert_time, MAX(n) AS revert_count
FROM r GROUP BY article, "user" HAVING MAX(n) >= 3
"""

CURRENT_THREE_REVERT_CASES_SQL = f"""
WITH c AS ({COUNTABLE_REVERTS_SQL}), t AS (SELECT MAX(timestamp) AS as_of FROM c)
SELECT article, "user", COUNT(*) AS revert_count, MAX(timestamp) AS last_revert_time
FROM c, t
WHERE c.timestamp BETWEEN t.as_of - INTERVAL 24 HOUR AND t.as_of
GROUP BY article, "user" HAVING COUNT(*) >= 3
"""
