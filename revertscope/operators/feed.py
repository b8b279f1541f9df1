"""Operators on the landed change feed (``recent_changes``-shaped frames).

The same expressions serve batch tables, scanned poll responses and streaming
micro-batches: every function is a ``DataFrame -> DataFrame`` transformation
built from JVM-side column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertscope import schemas
from revertscope.functions import keywords as kw
from revertscope.functions.timestamps import parse_feed_timestamp

DEFAULT_NAMESPACE = 0
EDIT_TYPES = ("edit", "new")


def is_bot(bot: Column) -> Column:
    """A bot edit: the flag is set to anything but exactly the text ``false``."""
    return bot.isNotNull() & (bot != F.lit("false"))


def not_bot(bot: Column) -> Column:
    """Missing flag or exactly ``false``; ``""``, ``true`` and variants are bots."""
    return bot.isNull() | (bot == F.lit("false"))


def filter_namespace(changes: DataFrame, ns: int | None = DEFAULT_NAMESPACE) -> DataFrame:
    """Keep changes of namespace ``ns`` (0 is articles); ``None`` keeps all."""
    if ns is None:
        return changes
    return changes.where(changes["ns"] == F.lit(ns))


def filter_bots(changes: DataFrame) -> DataFrame:
    """Drop changes flagged as bot edits."""
    return changes.where(not_bot(changes["bot"]))


def parse_timestamps(changes: DataFrame) -> DataFrame:
    """The feed's timestamp text as an instant, and whether it is usable."""
    ts = parse_feed_timestamp(changes["timestamp"])
    return changes.select(
        "rcid", "received_at", "timestamp", ts.alias("ts"), ts.isNotNull().alias("usable")
    )


def dedupe_changes(changes: DataFrame, keep: str = "first") -> DataFrame:
    """One row per rcid with the number of landed copies.

    ``keep="first"`` takes the copy landed first (earliest ``received_at``),
    ``"last"`` the copy landed last. The aggregate is partial on the map side,
    so each rcid's copies are combined before the shuffle.
    """
    schemas.require_columns(changes, schemas.CHANGE_COLUMNS, "dedupe_changes")
    # Ordering by landing time first and then by the whole row makes the pick
    # among copies landed at the same instant independent of partitioning.
    row = F.struct(changes["received_at"].alias("_landed"), *[changes[c] for c in schemas.CHANGE_COLUMNS])
    pick = F.min if keep == "first" else F.max
    return (
        changes.groupBy("rcid")
        .agg(pick(row).alias("_row"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in schemas.CHANGE_COLUMNS], "copies")
    )


def first_copies(changes: DataFrame, **values: Column) -> DataFrame:
    """One row per rcid with ``values`` as the copy landed first has them.

    Only these values are shuffled, so pass flags and times rather than the
    texts they come from. Of copies landed at the same instant the least counts.
    """
    row = F.struct(changes["received_at"].alias("_landed"), *[value.alias(name) for name, value in values.items()])
    first = changes.groupBy("rcid").agg(F.min(row).alias("_row"))
    return first.select("rcid", *[F.col(f"_row.{name}").alias(name) for name in values])


def revert_flags(
    comment: Column,
    tags: Column,
    tag_keywords: Sequence[str] = kw.TAG_KEYWORDS,
    summary_keywords: Sequence[str] = kw.SUMMARY_KEYWORDS,
    vandalism_keywords: Sequence[str] = kw.VANDALISM_KEYWORDS,
) -> tuple[Column, Column]:
    """(is_revert, is_vandalism_revert) for a change; neither is ever NULL.

    A revert is flagged by a revert tag or revert wording in the summary. A
    vandalism revert is a revert whose summary carries vandalism wording; tags
    never make it one.
    """
    revert = kw.tags_match(tags, tag_keywords) | kw.text_matches(comment, summary_keywords)
    vandalism = revert & kw.text_matches(comment, vandalism_keywords)
    return revert, vandalism


def with_revert_flags(changes: DataFrame, **keywords: Sequence[str]) -> DataFrame:
    revert, vandalism = revert_flags(changes["comment"], changes["tags"], **keywords)
    return changes.withColumn("is_revert", revert).withColumn("is_vandalism_revert", vandalism)


def classify_changes(changes: DataFrame, **keywords: Sequence[str]) -> DataFrame:
    """Classify every landed row, repeats kept, as a revert and a vandalism revert."""
    revert, vandalism = revert_flags(changes["comment"], changes["tags"], **keywords)
    return changes.select(
        "rcid",
        "received_at",
        changes["title"].alias("article"),
        "user",
        "revid",
        "old_revid",
        "timestamp",
        "comment",
        "tags",
        revert.alias("is_revert"),
        vandalism.alias("is_vandalism_revert"),
    )


def revert_signal_breakdown(
    changes: DataFrame,
    tag_keywords: Sequence[str] = kw.TAG_KEYWORDS,
    summary_keywords: Sequence[str] = kw.SUMMARY_KEYWORDS,
    vandalism_keywords: Sequence[str] = kw.VANDALISM_KEYWORDS,
) -> DataFrame:
    """Per landed row: which classifier signals fired, and the first matching tag."""
    return changes.select(
        "rcid",
        "received_at",
        kw.tags_match(changes["tags"], tag_keywords).alias("by_tag"),
        kw.text_matches(changes["comment"], summary_keywords).alias("by_summary"),
        kw.text_matches(changes["comment"], vandalism_keywords).alias("vandal_words"),
        kw.first_matching_tag(changes["tags"], tag_keywords).alias("matched_tag"),
    )


def qualifying_reverts(
    changes: DataFrame, namespace: int | None = DEFAULT_NAMESPACE, **keywords: Sequence[str]
) -> DataFrame:
    """Article-namespace, non-bot reverts, with ``ts`` parsed (maybe NULL).

    All input columns are kept, plus ``ts``, ``is_revert`` and
    ``is_vandalism_revert``.
    """
    df = filter_bots(filter_namespace(changes, namespace))
    df = with_revert_flags(df, **keywords).where(F.col("is_revert"))
    return df.withColumn("ts", parse_feed_timestamp(F.col("timestamp")))


def as_revert_rows(qualified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Revert-history columns from :func:`qualifying_reverts` output."""
    return qualified.select(
        F.col("title").alias("article"),
        "user",
        "revid",
        "old_revid",
        F.col("ts").alias("timestamp"),
        F.col("is_vandalism_revert").alias("is_vandalism"),
        "comment",
        *extra,
    )


def extract_reverts(
    changes: DataFrame,
    namespace: int | None = DEFAULT_NAMESPACE,
    extra: Sequence[str] = (),
    **keywords: Sequence[str],
) -> DataFrame:
    """Revert-history rows from the feed: one per qualifying landed row.

    Copies of one change are all kept, as overlapping polls store it again.
    Rows without a usable timestamp are left out (see :func:`rejected_reverts`).
    ``extra`` carries more input columns along, such as ``received_at``.
    """
    q = qualifying_reverts(changes, namespace, **keywords).where(F.col("ts").isNotNull())
    return as_revert_rows(q, extra)


def rejected_reverts(
    changes: DataFrame, namespace: int | None = DEFAULT_NAMESPACE, **keywords: Sequence[str]
) -> DataFrame:
    """Qualifying reverts that cannot be stored because their timestamp is unusable."""
    q = qualifying_reverts(changes, namespace, **keywords).where(F.col("ts").isNull())
    cols = [c for c in ("response_id", "position") if c in changes.columns]
    return q.select(*cols, "rcid", "revid", "title", "user", "timestamp", F.lit("bad_timestamp").alias("reason"))


def reject_reason(changes: DataFrame) -> Column:
    """First failing check of a landed row, or NULL when it passes.

    Order: ``bad_timestamp``, ``missing_revid`` (an edit or page creation with
    revision 0), ``missing_title`` (empty or blank title).
    """
    return (
        F.when(parse_feed_timestamp(changes["timestamp"]).isNull(), F.lit("bad_timestamp"))
        .when(changes["type"].isin(*EDIT_TYPES) & (changes["revid"] == 0), F.lit("missing_revid"))
        .when(F.coalesce(changes["title"], F.lit("")).rlike(r"(?U)^\s*\z"), F.lit("missing_title"))
    )


def quarantine_bad_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (good rows unchanged, rejects with a reason)."""
    tagged = changes.withColumn("_reason", reject_reason(changes))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "rcid", "received_at", F.col("_reason").alias("reason"), "timestamp"
    )
    return good, rejects


def analysis_changes(
    changes: DataFrame, *columns: str, types: Sequence[str] | None = None, **keywords: Sequence[str]
) -> DataFrame:
    """The change set behind the feed statistics.

    One row per rcid (first landed copy), usable timestamp, article namespace,
    no bots, of the given ``types`` if any; with ``ts``, ``day``, the two revert
    flags and ``columns``.
    """
    ts = parse_feed_timestamp(changes["timestamp"])
    revert, vandalism = revert_flags(changes["comment"], changes["tags"], **keywords)
    counts = ts.isNotNull() & (changes["ns"] == DEFAULT_NAMESPACE) & not_bot(changes["bot"])
    if types is not None:
        counts = counts & changes["type"].isin(*types)
    values = {"ts": ts, "is_revert": revert, "is_vandalism_revert": vandalism, **{c: changes[c] for c in columns}}
    first = first_copies(changes, _counts=counts, **values)
    return first.where("_counts").drop("_counts").withColumn("day", F.to_date("ts"))


def latest_changes(changes: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent article changes by non-bots, newest first.

    Copies of an rcid count once, taken from the copy landed last. Ties on the
    timestamp go to the larger revid, then the larger rcid. The top-n runs as
    a per-partition top-n followed by a merge of at most n rows per partition.
    """
    df = filter_bots(filter_namespace(changes, DEFAULT_NAMESPACE))
    df = df.withColumn("_ts", parse_feed_timestamp(F.col("timestamp"))).where(F.col("_ts").isNotNull())
    cols = ["rcid", "title", "user", "revid", "old_revid", "_ts", "comment", "tags"]
    last = (
        df.groupBy("rcid")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )
    order = [F.col("_ts").desc(), F.col("revid").desc(), F.col("rcid").desc()]
    top = last.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "rcid",
        "title",
        "user",
        "revid",
        "old_revid",
        F.col("_ts").alias("timestamp"),
        "comment",
        "tags",
    )


# DuckDB statements of what the feed queries return, over a view named
# recent_changes; independent checks of the Spark plans. The fragments spell
# out the strict timestamp form, the default keyword sets and the bot rule.
def _sql_any(expr: str, words: Sequence[str]) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


SQL_FEED_TS = (
    "(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END)"
)
SQL_BY_TAG = (
    "(len(list_filter(coalesce(tags, []), lambda t: coalesce("
    + _sql_any("lower(t)", kw.TAG_KEYWORDS)
    + ", false))) > 0)"
)
SQL_BY_SUMMARY = _sql_any("lower(coalesce(comment, ''))", kw.SUMMARY_KEYWORDS)
SQL_VANDAL_WORDS = _sql_any("lower(coalesce(comment, ''))", kw.VANDALISM_KEYWORDS)
SQL_IS_REVERT = f"({SQL_BY_TAG} OR {SQL_BY_SUMMARY})"
SQL_IS_VANDALISM_REVERT = f"({SQL_IS_REVERT} AND {SQL_VANDAL_WORDS})"
SQL_NOT_BOT = "(bot IS NULL OR bot = 'false')"
SQL_DEDUPED = """(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rcid ORDER BY received_at) AS _rn,
         count(*) OVER (PARTITION BY rcid) AS copies
  FROM recent_changes) WHERE _rn = 1)"""
# The change set behind the feed statistics.
SQL_ANALYSIS_CHANGES = f"""(SELECT *, {SQL_FEED_TS} AS ts, CAST({SQL_FEED_TS} AS DATE) AS day,
  {SQL_IS_REVERT} AS is_revert, {SQL_IS_VANDALISM_REVERT} AS is_vandalism_revert
  FROM {SQL_DEDUPED} WHERE {SQL_FEED_TS} IS NOT NULL AND ns = 0 AND {SQL_NOT_BOT})"""

FILTER_NAMESPACE_SQL = "SELECT * FROM recent_changes WHERE ns = 0"
FILTER_BOTS_SQL = f"SELECT * FROM recent_changes WHERE {SQL_NOT_BOT}"
PARSE_TIMESTAMPS_SQL = f"""SELECT rcid, received_at, timestamp, {SQL_FEED_TS} AS ts, {SQL_FEED_TS} IS NOT NULL AS usable
FROM recent_changes"""
DEDUPE_CHANGES_SQL = f"SELECT * FROM {SQL_DEDUPED}"
CLASSIFY_CHANGES_SQL = f"""SELECT rcid, received_at, title AS article, "user", revid, old_revid, timestamp, comment, tags,
  {SQL_IS_REVERT} AS is_revert, {SQL_IS_VANDALISM_REVERT} AS is_vandalism_revert
FROM recent_changes"""
REVERT_SIGNAL_BREAKDOWN_SQL = f"""SELECT rcid, received_at, {SQL_BY_TAG} AS by_tag, {SQL_BY_SUMMARY} AS by_summary,
  {SQL_VANDAL_WORDS} AS vandal_words,
  list_filter(coalesce(tags, []), lambda t: coalesce({_sql_any("lower(t)", kw.TAG_KEYWORDS)}, false))[1] AS matched_tag
FROM recent_changes"""
EXTRACT_REVERTS_SQL = f"""SELECT title AS article, "user", revid, old_revid, {SQL_FEED_TS} AS timestamp,
  {SQL_IS_VANDALISM_REVERT} AS is_vandalism, comment
FROM recent_changes
WHERE ns = 0 AND {SQL_NOT_BOT} AND {SQL_IS_REVERT} AND {SQL_FEED_TS} IS NOT NULL"""
QUARANTINE_BAD_CHANGES_SQL = f"""SELECT rcid, received_at,
  CASE WHEN {SQL_FEED_TS} IS NULL THEN 'bad_timestamp'
       WHEN type IN ('edit', 'new') AND revid = 0 THEN 'missing_revid'
       WHEN regexp_full_match(coalesce(title, ''), '\\s*') THEN 'missing_title' END AS reason,
  timestamp
FROM recent_changes
WHERE {SQL_FEED_TS} IS NULL OR (type IN ('edit', 'new') AND revid = 0) OR regexp_full_match(coalesce(title, ''), '\\s*')"""
LATEST_CHANGES_SQL = f"""WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rcid ORDER BY received_at DESC) AS rn
                 FROM recent_changes WHERE ns = 0 AND {SQL_NOT_BOT} AND {SQL_FEED_TS} IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY {SQL_FEED_TS} DESC, revid DESC, rcid DESC) AS INT) AS rank,
       rcid, title, "user", revid, old_revid, {SQL_FEED_TS} AS timestamp, comment, tags
FROM c ORDER BY rank LIMIT 50"""
