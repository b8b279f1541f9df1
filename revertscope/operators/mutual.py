"""Mutual-revert detection: editors reverting on one article within a day.

What two editors have in common is found where all their reverts meet (see
:mod:`revertscope.operators.pairing`), so no pairs are shuffled to be counted.

Only :func:`revert_pairs`, whose result is the pairs themselves, joins reverts
with reverts: both sides carry a time bucket as wide as the window, one side
is copied into the neighbouring buckets, and the join runs on
``(article, bucket)`` with the exact band as a residual filter, so each pair
meets exactly once. A hot article-day there is left to AQE's skew-join split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertscope.functions.timestamps import epoch_micros
from revertscope.operators.pairing import by_name, last_pairs, pair_counts, summarised_pairs
from revertscope.operators.timeline import interval_micros, rolling_count

DEFAULT_WINDOW_HOURS = 24
DEFAULT_MIN_EACH = 2


def _banded(countable: DataFrame, window_us: int, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    base = countable.where(F.col("article").isNotNull() & F.col("user").isNotNull())
    base = base.withColumn("_us", epoch_micros(F.col("timestamp")))
    base = base.withColumn("_bk", F.floor(F.col("_us") / F.lit(window_us)))
    left = base.select(
        "article",
        "_bk",
        F.col("user").alias("user_a"),
        F.col("timestamp").alias("ts_a"),
        F.col("_us").alias("_us_a"),
        *[F.col(c).alias(f"{c}_a") for c in cols],
    )
    right = base.select(
        "article",
        F.explode(F.array(F.col("_bk") - 1, F.col("_bk"), F.col("_bk") + 1)).alias("_bk"),
        F.col("user").alias("user_b"),
        F.col("timestamp").alias("ts_b"),
        F.col("_us").alias("_us_b"),
        *[F.col(c).alias(f"{c}_b") for c in cols],
    )
    return left, right


def _band_join(left: DataFrame, right: DataFrame, window_us: int) -> DataFrame:
    joined = left.join(right, on=["article", "_bk"], how="inner")
    return joined.where(
        (F.col("user_a") < F.col("user_b")) & (F.abs(F.col("_us_a") - F.col("_us_b")) <= F.lit(window_us))
    )


def revert_pairs(countable: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Every pair of countable reverts by two editors on one article within the window.

    ``user_a < user_b`` by code point, so ``Zed`` precedes ``alice``; repeated
    rows multiply the pairs. Output grows with the square of an article's
    reverts per window, so aggregate it (:func:`pair_stats`) rather than store it.
    """
    window_us = interval_micros(window_hours, "hours")
    left, right = _banded(countable, window_us, ["revid"])
    pairs = _band_join(left, right, window_us)
    return pairs.select("article", "user_a", "user_b", "ts_a", "ts_b", "revid_a", "revid_b")


def revert_pair_fanout(countable: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Per article and UTC day: its reverts, and how many rows of :func:`revert_pairs` have their later revert then.

    Pairs are counted without forming any: for each revert, all of the article's
    reverts in the window before it less its editor's own. That counts two reverts
    at the same instant from both sides, so those pairs are taken off once.
    """
    window_us = interval_micros(window_hours, "hours")
    rows = countable.where(F.col("article").isNotNull() & F.col("user").isNotNull()).select("article", "user", "timestamp")
    counted = rolling_count(rows, ["article"], "timestamp", window_us, name="by_all")
    counted = rolling_count(counted, ["article", "user"], "timestamp", window_us, name="by_editor")
    seen = counted.select("article", "timestamp", F.lit(1).alias("reverts"), (F.col("by_all") - F.col("by_editor")).alias("pairs"))
    per_editor = rows.groupBy("article", "user", "timestamp").agg(F.count("*").alias("n"))
    ties = per_editor.groupBy("article", "timestamp").agg(((F.sum(F.col("n") * F.col("n")) - F.pow(F.sum("n"), F.lit(2))) / 2).cast("long").alias("pairs"))
    both = seen.unionByName(ties.select("article", "timestamp", F.lit(0).alias("reverts"), "pairs"))
    return both.groupBy("article", F.to_date("timestamp").alias("day")).agg(F.sum("reverts").alias("reverts"), F.sum("pairs").alias("pairs"))


def pair_stats(countable: DataFrame, window_hours: float = DEFAULT_WINDOW_HOURS, daily: bool = False, at_least: int = 1) -> DataFrame:
    """Per article and editor pair with ``at_least`` so many revert pairs: their number and the last one.

    Both counts equal the pair count: every pair counts once for each editor.
    Repeated ``(article, user, timestamp)`` rows are weights.

    With ``daily`` there is one row per ``day`` of ``user_a``'s reverts; the counts of all days add up to the whole.
    """
    reverts = countable.select("article", "user", "timestamp", F.lit(1).cast("long").alias("rows"))
    counted = pair_counts(reverts, interval_micros(window_hours, "hours"), ["rows"], daily, at_least=at_least)
    return counted.select(
        "article",
        "user_a",
        "user_b",
        F.col("pairs_rows").alias("reverts_user_a"),
        F.col("pairs_rows").alias("reverts_user_b"),
        F.col("last_rows").alias("last_interaction"),
        *(["day"] if daily else []),
    )


def order_mutual(cases: DataFrame) -> DataFrame:
    return cases.orderBy(F.col("last_interaction").desc(), "article", "user_a", "user_b")


def mutual_revert_cases(
    countable: DataFrame,
    min_each: int = DEFAULT_MIN_EACH,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Pairs with at least ``min_each`` shared revert pairs on one article.

    Counts are pair counts, so one revert against two by the other editor is a
    case, and pairs add up over all history. Nothing checks who reverted whom.
    """
    return pair_stats(countable, window_hours, at_least=min_each)


def mutual_evidence(countable: DataFrame, min_each: int = DEFAULT_MIN_EACH, window_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """The reverts behind each mutual case: those of either editor with one by the other within the window.

    ``article, user_a, user_b`` name the case; ``user, revid, old_revid, timestamp, comment`` are as stored.
    A revert stored twice gives two rows.
    """
    reverts = countable.select("article", "user", "timestamp", "revid", "old_revid", "comment")

    def taking_part(rows: pa.Table, x: np.ndarray, y: np.ndarray, case: np.ndarray, cases: int) -> pa.Table:
        in_case = (np.bincount(case, minlength=cases) >= min_each)[case]
        x, y, case = x[in_case], y[in_case], case[in_case]
        # Any pair of a case tells the names of its editors.
        pair = last_pairs(case, cases)
        a, b = by_name(rows, x[pair], y[pair]) if len(x) else (pair, pair)
        found = np.unique(np.concatenate([case * len(rows) + x, case * len(rows) + y]))
        case, revert = found // len(rows), found % len(rows)
        names = {"article": rows["article"].take(revert), "user_a": rows["user"].take(a[case]), "user_b": rows["user"].take(b[case])}
        return pa.table(names | {c: rows[c].take(revert) for c in ("user", "revid", "old_revid", "timestamp", "comment")})

    schema = "article string, user_a string, user_b string, user string, revid long, old_revid long, timestamp timestamp_ntz, comment string"
    return summarised_pairs(reverts, interval_micros(window_hours, "hours"), taking_part, schema)


def mutual_revert_cases_per_user(
    countable: DataFrame,
    min_each: int = DEFAULT_MIN_EACH,
    window_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Pairs in which each editor has ``min_each`` own reverts taking part in pairs.

    A revert takes part when the other editor has a revert within the window;
    a revision stored twice counts once. Every key is also a key of
    :func:`mutual_revert_cases`.
    """
    reverts = countable.select("article", "user", "timestamp", "revid")

    def revisions(rows: pa.Table, x: np.ndarray, y: np.ndarray, case: np.ndarray, cases: int) -> pa.Table:
        us, revision = rows["_us"].to_numpy(), rows["revid"].combine_chunks().dictionary_encode()
        number = revision.indices.fill_null(-1).to_numpy()

        def distinct(reverts: np.ndarray) -> np.ndarray:
            stored = number[reverts] >= 0
            taking_part = np.unique(case[stored] * len(rows) + number[reverts[stored]])
            return np.bincount(taking_part // len(rows), minlength=cases)

        of_x, of_y = distinct(x), distinct(y)
        found = np.flatnonzero((of_x >= min_each) & (of_y >= min_each))
        pair = last_pairs(case, cases)[found]
        a, b = by_name(rows, x[pair], y[pair])
        swapped = a != x[pair]
        return pa.table(
            {
                "article": rows["article"].take(a),
                "user_a": rows["user"].take(a),
                "user_b": rows["user"].take(b),
                "reverts_user_a": np.where(swapped, of_y[found], of_x[found]),
                "reverts_user_b": np.where(swapped, of_x[found], of_y[found]),
                "last_interaction": pa.array(np.maximum(us[a], us[b])).cast(pa.timestamp("us")),
            }
        )

    schema = "article string, user_a string, user_b string, reverts_user_a long, reverts_user_b long, last_interaction timestamp_ntz"
    return summarised_pairs(reverts, interval_micros(window_hours, "hours"), revisions, schema, totals=[])


def mutual_pairs_across_articles(cases: DataFrame, min_articles: int = 2) -> DataFrame:
    """Editor pairs with mutual cases on at least ``min_articles`` articles.

    ``cases`` has one row per article and pair, so its rows are its articles.
    """
    return (
        cases.groupBy("user_a", "user_b")
        .agg(
            F.count("article").alias("articles"),
            F.sum("reverts_user_a").cast("long").alias("total_pairs"),
            F.max("last_interaction").alias("last_interaction"),
        )
        .where(F.col("articles") >= F.lit(min_articles))
    )


_COUNTABLE = "(SELECT * FROM revert_events WHERE is_vandalism = FALSE AND timestamp IS NOT NULL)"

# DuckDB statements of the same results, joined on the article alone, as an
# independent check of the bucketed band join.
REVERT_PAIRS_SQL = f"""
SELECT a.article, a."user" AS user_a, b."user" AS user_b, a.timestamp AS ts_a, b.timestamp AS ts_b,
       a.revid AS revid_a, b.revid AS revid_b
FROM {_COUNTABLE} a JOIN {_COUNTABLE} b ON a.article = b.article
WHERE a."user" < b."user"
  AND ABS(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 86400000000
"""

PAIR_STATS_SQL = f"""
SELECT article, user_a, user_b, COUNT(*) AS reverts_user_a, COUNT(*) AS reverts_user_b,
       MAX(GREATEST(ts_a, ts_b)) AS last_interaction
FROM ({REVERT_PAIRS_SQL}) GROUP BY article, user_a, user_b
"""

MUTUAL_REVERT_CASES_SQL = f"""
SELECT * FROM ({PAIR_STATS_SQL}) WHERE reverts_user_a >= 2 AND reverts_user_b >= 2
"""


def mutual_revert_cases_sql(source: str) -> str:
    """The mutual-revert statement over any relation with the history columns."""
    return MUTUAL_REVERT_CASES_SQL.replace("FROM revert_events", f"FROM ({source})")

MUTUAL_REVERT_CASES_PER_USER_SQL = f"""
SELECT article, user_a, user_b, COUNT(DISTINCT revid_a) AS reverts_user_a,
       COUNT(DISTINCT revid_b) AS reverts_user_b, MAX(GREATEST(ts_a, ts_b)) AS last_interaction
FROM ({REVERT_PAIRS_SQL}) GROUP BY article, user_a, user_b
HAVING COUNT(DISTINCT revid_a) >= 2 AND COUNT(DISTINCT revid_b) >= 2
"""

MUTUAL_PAIRS_ACROSS_ARTICLES_SQL = f"""
SELECT user_a, user_b, COUNT(DISTINCT article) AS articles, CAST(SUM(reverts_user_a) AS BIGINT) AS total_pairs,
       MAX(last_interaction) AS last_interaction
FROM ({MUTUAL_REVERT_CASES_SQL}) GROUP BY user_a, user_b HAVING COUNT(DISTINCT article) >= 2
"""
