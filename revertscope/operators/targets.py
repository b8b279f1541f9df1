"""Who reverted whom: linking each revert to the revision it replaced.

A revert's parent is the change whose ``revid`` equals the revert's
``old_revid``. The parent table is reduced to one row per revision before the
join, so the join is a plain equi-join on revision ids (hash-partitioned on
both sides, skew left to AQE) and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertscope import schemas
from revertscope.functions.timestamps import epoch_micros, parse_feed_timestamp
from revertscope.operators import feed as feed_sql
from revertscope.operators.feed import (
    DEFAULT_NAMESPACE,
    EDIT_TYPES,
    as_revert_rows,
    first_copies,
    not_bot,
    qualifying_reverts,
    revert_flags,
)
from revertscope.operators.timeline import interval_micros


def _parents(changes: DataFrame) -> DataFrame:
    """One row per non-zero revision id: its editor and time.

    When several changes carry a revision, an edit or page creation wins over
    other types, then the smallest rcid.
    """
    row = F.struct("user", "ts")
    return (
        changes.where(F.col("revid") != 0)
        .groupBy("revid")
        .agg(F.min_by(row, F.struct("priority", "rcid")).alias("_p"))
        .select(
            F.col("revid").alias("_parent_revid"),
            F.col("_p.user").alias("reverted_user"),
            F.col("_p.ts").alias("parent_timestamp"),
        )
    )


def revert_targets(recent_changes: DataFrame) -> DataFrame:
    """For each revert in the feed with a known parent, the editor it reverted.

    Reverts follow the revert-history extraction rules over one row per rcid.
    ``self_revert`` is true when both editors are known and equal as given.
    """
    return _linked_reverts(recent_changes).drop("is_vandalism")


def _linked_reverts(recent_changes: DataFrame) -> DataFrame:
    """The rows of :func:`revert_targets` and whether each undid vandalism."""
    revert, vandalism = revert_flags(F.col("comment"), F.col("tags"))
    qualifies = revert & (F.col("ns") == DEFAULT_NAMESPACE) & not_bot(F.col("bot"))
    changes = first_copies(
        recent_changes,
        qualifies=qualifies,
        article=F.when(qualifies, F.col("title")),
        user=F.col("user"),
        revid=F.col("revid"),
        old_revid=F.col("old_revid"),
        ts=parse_feed_timestamp(F.col("timestamp")),
        priority=F.when(F.col("type").isin(*EDIT_TYPES), 0).otherwise(1),
        is_vandalism=vandalism,
    )
    reverts = changes.where(F.col("qualifies") & F.col("ts").isNotNull() & (F.col("old_revid") != 0))
    reverts = reverts.select(
        "article",
        "revid",
        F.col("user").alias("reverter"),
        F.col("ts").alias("timestamp"),
        "old_revid",
        "is_vandalism",
    )
    joined = reverts.join(_parents(changes), reverts["old_revid"] == F.col("_parent_revid"), "inner")
    return joined.select(
        "article",
        "revid",
        "reverter",
        "reverted_user",
        "timestamp",
        "parent_timestamp",
        (
            F.col("reverter").isNotNull()
            & F.col("reverted_user").isNotNull()
            & (F.col("reverter") == F.col("reverted_user"))
        ).alias("self_revert"),
        "is_vandalism",
    )


def team_revert_cases(recent_changes: DataFrame, limit: int = 3, window_hours: float = 24) -> DataFrame:
    """Editors who together revert one editor ``limit`` times within the window, each staying below the limit.

    A group is all reverts of one editor on one article in the window up to one of
    them, both ends included; it counts if it has ``limit`` reverts or more and no
    reverter made as many alone. Vandalism reverts, self-reverts and unknown editors are
    left out. One row per article and reverted editor: the size of the largest such
    group, everyone in one of them in code point order, and the latest one's time.

    Rows are windowed per time bucket, each also copied into the next bucket, so a
    much-reverted editor is spread over tasks.
    """
    reach = interval_micros(window_hours, "hours")
    rows = _linked_reverts(recent_changes).where(
        ~F.col("is_vandalism") & ~F.col("self_revert") & F.col("reverter").isNotNull() & F.col("reverted_user").isNotNull()
    )
    rows = rows.select("article", "reverted_user", "reverter", "timestamp", epoch_micros(F.col("timestamp")).alias("us"))
    bucket = F.floor(F.col("us") / reach)
    copies = F.inline(F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")), F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own"))))
    near = Window.partitionBy("article", "reverted_user", "bucket").orderBy("us")
    alone = Window.partitionBy("article", "reverted_user", "bucket", "reverter").orderBy("us")
    up_to = near.rangeBetween(-reach, Window.currentRow)
    # A reverter reaches the limit alone if the revert that many back is still in the window.
    grouped = (
        rows.select("*", copies)
        .withColumn("nth_back", F.lag("us", limit - 1).over(alone))
        .withColumns({"size": F.count("*").over(up_to), "reached": F.max("nth_back").over(up_to)})
        .withColumn("team", F.col("own") & (F.col("size") >= limit) & ~F.coalesce(F.col("reached") >= F.col("us") - reach, F.lit(False)))
        .withColumn("in_team", F.max("team").over(near.rangeBetween(Window.currentRow, reach)))
        .where("in_team")
    )
    return grouped.groupBy("article", "reverted_user").agg(
        F.max(F.when(F.col("team"), F.col("size"))).alias("reverts"),
        F.array_sort(F.collect_set("reverter")).alias("reverters"),
        F.max(F.when(F.col("team"), F.col("timestamp"))).alias("last_time"),
    )


def article_controversy(recent_changes: DataFrame) -> DataFrame:
    """How contested each article is, from editors who reverted each other there.

    A pair weighs as much as its editor with fewer edits of the article, so newcomers
    count little. The score is the number of editors in pairs times the weights of all
    pairs but the heaviest, so a single feud scores 0. Vandalism reverts are left out.
    Articles without such a pair have no row.
    """
    reverts = _linked_reverts(recent_changes).where(~F.col("is_vandalism") & (F.col("reverter") != F.col("reverted_user")))
    forward = F.col("reverter") < F.col("reverted_user")
    pairs = (
        reverts.groupBy("article", F.least("reverter", "reverted_user").alias("a"), F.greatest("reverter", "reverted_user").alias("b"))
        .agg(F.max(forward).alias("forward"), F.max(~forward).alias("back"))
        .where("forward and back")
    )
    here = F.col("ns") == DEFAULT_NAMESPACE
    changes = first_copies(recent_changes, article=F.when(here, F.col("title")), user=F.col("user"))
    edits = changes.where(F.col("article").isNotNull() & F.col("user").isNotNull()).groupBy("article", "user").agg(F.count("*").alias("edits"))
    # One row per editor of a pair, so that the edits are joined once.
    ends = pairs.select("article", "a", "b", F.explode(F.array("a", "b")).alias("user")).join(edits, ["article", "user"])
    weights = ends.groupBy("article", "a", "b").agg(F.min("edits").alias("weight"))
    feuds = weights.groupBy("article").agg(F.count("*").alias("pairs"), (F.sum("weight") - F.max("weight")).alias("shared"))
    editors = ends.select("article", "user").distinct().groupBy("article").agg(F.count("*").alias("editors"))
    return feuds.join(editors, "article").select("article", "editors", "pairs", (F.col("editors") * F.col("shared")).alias("score"))


def revert_graph_edges(targets: DataFrame) -> DataFrame:
    """Directed edges reverter -> reverted editor, with counts and time span."""
    return (
        targets.where(
            F.col("reverter").isNotNull()
            & F.col("reverted_user").isNotNull()
            & (F.col("reverter") != F.col("reverted_user"))
        )
        .groupBy("reverter", "reverted_user")
        .agg(
            F.count(F.lit(1)).alias("reverts"),
            F.countDistinct("article").alias("articles"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def direct_mutual_reverts(targets: DataFrame, min_each: int = 2) -> DataFrame:
    """Editor pairs who reverted each other's revisions on one article.

    Both directions need at least ``min_each`` reverts; no time window applies.
    """
    t = targets.where(
        F.col("reverter").isNotNull() & F.col("reverted_user").isNotNull() & ~F.col("self_revert")
    )
    a_first = F.col("reverter") < F.col("reverted_user")
    t = t.select(
        "article",
        F.least("reverter", "reverted_user").alias("user_a"),
        F.greatest("reverter", "reverted_user").alias("user_b"),
        a_first.alias("_ab"),
        "timestamp",
    )
    return (
        t.groupBy("article", "user_a", "user_b")
        .agg(
            F.count(F.when(F.col("_ab"), 1)).alias("a_reverted_b"),
            F.count(F.when(~F.col("_ab"), 1)).alias("b_reverted_a"),
            F.max("timestamp").alias("last_time"),
        )
        .where((F.col("a_reverted_b") >= F.lit(min_each)) & (F.col("b_reverted_a") >= F.lit(min_each)))
    )


def self_reverts(targets: DataFrame) -> DataFrame:
    """Per editor: reverts of their own previous revision, and on how many articles."""
    return (
        targets.where(F.col("self_revert"))
        .groupBy(F.col("reverter").alias("user"))
        .agg(F.count(F.lit(1)).alias("self_reverts"), F.countDistinct("article").alias("articles"))
    )


def revert_latency(targets: DataFrame) -> DataFrame:
    """Per article: how long reverted revisions survived, in whole seconds.

    The lower median is computed exactly from per-(article, latency) counts and
    a running sum, so no article's values are gathered in one place.
    """
    t = targets.where(
        F.col("parent_timestamp").isNotNull() & (F.col("timestamp") >= F.col("parent_timestamp"))
    ).select(
        "article",
        F.floor((epoch_micros(F.col("timestamp")) - epoch_micros(F.col("parent_timestamp"))) / 1_000_000)
        .cast("long")
        .alias("latency"),
    )
    counts = t.groupBy("article", "latency").agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy("article")
    w_run = w_all.orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_total", F.sum("n").over(w_all)).withColumn("_run", F.sum("n").over(w_run))
    return ranked.groupBy("article").agg(
        F.max("_total").cast("long").alias("reverts"),
        F.min(F.when(2 * F.col("_run") >= F.col("_total"), F.col("latency"))).alias("median_seconds"),
        F.max("latency").alias("max_seconds"),
        F.coalesce(F.sum(F.when(F.col("latency") < 60, F.col("n"))), F.lit(0)).cast("long").alias("under_minute"),
    )


def missing_parent_revisions(recent_changes: DataFrame, history: DataFrame) -> DataFrame:
    """Per article: reverts whose parent revision appears in neither table.

    Reverts are the stored history plus the feed's extracted reverts; known
    revisions are every non-zero revid in either table.
    """
    stored = schemas.as_history(history).select("article", "old_revid")
    fresh = as_revert_rows(qualifying_reverts(recent_changes).where(F.col("ts").isNotNull())).select(
        "article", "old_revid"
    )
    reverts = stored.unionByName(fresh)
    known = (
        recent_changes.select("revid")
        .unionByName(history.select("revid"))
        .where(F.col("revid").isNotNull() & (F.col("revid") != 0))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = reverts.join(known, reverts["old_revid"] == known["revid"], "left")
    missing = F.col("old_revid").isNotNull() & (F.col("old_revid") != 0) & F.col("_known").isNull()
    return (
        joined.where(F.col("article").isNotNull())
        .groupBy("article")
        .agg(F.count(F.lit(1)).alias("reverts"), F.count(F.when(missing, 1)).alias("missing_parents"))
        .where(F.col("missing_parents") > 0)
    )


# DuckDB statements of who reverted whom, over views named after the landed
# tables; independent checks of the Spark plans.
_SQL_TS = feed_sql.SQL_FEED_TS
_SQL_REVERTS = f"""(SELECT rcid, title, revid, "user", {_SQL_TS} AS ts, old_revid FROM {feed_sql.SQL_DEDUPED}
  WHERE ns = 0 AND {feed_sql.SQL_NOT_BOT} AND {feed_sql.SQL_IS_REVERT} AND {_SQL_TS} IS NOT NULL)"""
_SQL_PARENTS = f"""(SELECT revid AS p_revid, "user" AS p_user, {_SQL_TS} AS p_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY revid ORDER BY CASE WHEN type IN ('edit', 'new') THEN 0 ELSE 1 END, rcid) AS rn
  FROM {feed_sql.SQL_DEDUPED} WHERE revid <> 0) WHERE rn = 1)"""
REVERT_TARGETS_SQL = f"""SELECT r.title AS article, r.revid, r."user" AS reverter, p.p_user AS reverted_user, r.ts AS timestamp,
  p.p_ts AS parent_timestamp, coalesce(r."user" = p.p_user, false) AS self_revert
FROM {_SQL_REVERTS} r JOIN {_SQL_PARENTS} p ON r.old_revid = p.p_revid
WHERE r.old_revid <> 0"""
REVERT_GRAPH_EDGES_SQL = f"""SELECT reverter, reverted_user, count(*) AS reverts, count(DISTINCT article) AS articles,
  min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ({REVERT_TARGETS_SQL})
WHERE reverter IS NOT NULL AND reverted_user IS NOT NULL AND reverter <> reverted_user GROUP BY 1, 2"""
DIRECT_MUTUAL_REVERTS_SQL = f"""SELECT article, least(reverter, reverted_user) AS user_a, greatest(reverter, reverted_user) AS user_b,
  count(*) FILTER (reverter < reverted_user) AS a_reverted_b, count(*) FILTER (reverter > reverted_user) AS b_reverted_a,
  max(timestamp) AS last_time
FROM ({REVERT_TARGETS_SQL})
WHERE reverter IS NOT NULL AND reverted_user IS NOT NULL AND NOT self_revert
GROUP BY 1, 2, 3
HAVING count(*) FILTER (reverter < reverted_user) >= 2 AND count(*) FILTER (reverter > reverted_user) >= 2"""
SELF_REVERTS_SQL = f"""SELECT reverter AS "user", count(*) AS self_reverts, count(DISTINCT article) AS articles
FROM ({REVERT_TARGETS_SQL}) WHERE self_revert GROUP BY 1"""
REVERT_LATENCY_SQL = f"""WITH t AS (
  SELECT article, CAST(floor((epoch_us(timestamp) - epoch_us(parent_timestamp)) / 1000000) AS BIGINT) AS lat
  FROM ({REVERT_TARGETS_SQL}) WHERE parent_timestamp IS NOT NULL AND timestamp >= parent_timestamp)
SELECT article, count(*) AS reverts, CAST(quantile_disc(lat, 0.5) AS BIGINT) AS median_seconds, max(lat) AS max_seconds,
  count(*) FILTER (lat < 60) AS under_minute
FROM t GROUP BY 1"""
MISSING_PARENT_REVISIONS_SQL = f"""WITH r AS (
  SELECT article, old_revid FROM revert_events
  UNION ALL SELECT article, old_revid FROM ({feed_sql.EXTRACT_REVERTS_SQL})),
k AS (SELECT revid FROM recent_changes WHERE revid <> 0
      UNION SELECT revid FROM revert_events WHERE revid IS NOT NULL AND revid <> 0)
SELECT article, count(*) AS reverts,
  count(*) FILTER (old_revid IS NOT NULL AND old_revid <> 0 AND old_revid NOT IN (SELECT revid FROM k)) AS missing_parents
FROM r WHERE article IS NOT NULL GROUP BY 1 HAVING missing_parents > 0"""
