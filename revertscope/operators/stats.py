"""Summaries of the feed, the stored history and the poll responses.

All are grouped aggregates with map-side partial aggregation; distinct counts
are two-level (distinct keys first, then counts), and top-k per group uses a
``row_number`` filter that Spark turns into a per-partition group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertscope.functions import keywords as kw
from revertscope.functions.names import normal_form
from revertscope.functions.timestamps import (
    epoch_micros,
    format_report_time,
    hour_start,
    iso_week_monday,
    parse_feed_timestamp,
)
from revertscope.operators.feed import (
    EDIT_TYPES,
    analysis_changes,
    first_copies,
    is_bot,
    revert_flags,
)
from revertscope.operators import feed as feed_sql
from revertscope.operators import history as history_sql
from revertscope.operators import mutual as mutual_sql
from revertscope.sources import responses as responses_sql
from revertscope.operators.timeline import sequence_in_key


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------- feed


def article_revert_daily(recent_changes: DataFrame) -> DataFrame:
    """Per article and UTC day: edits, reverts and vandalism reverts."""
    ch = analysis_changes(recent_changes, "title", types=EDIT_TYPES)
    return ch.groupBy(F.col("title").alias("article"), "day").agg(
        F.count(F.lit(1)).alias("edits"),
        _count_if(F.col("is_revert")).alias("reverts"),
        _count_if(F.col("is_vandalism_revert")).alias("vandalism_reverts"),
    )


def article_revert_rates(recent_changes: DataFrame) -> DataFrame:
    """Per article: edits, reverts, revert share and distinct editors and reverters."""
    ch = analysis_changes(recent_changes, "title", "user", types=EDIT_TYPES)
    per_user = ch.groupBy("title", "user").agg(
        F.count(F.lit(1)).alias("e"), _count_if(F.col("is_revert")).alias("r")
    )
    return per_user.groupBy(F.col("title").alias("article")).agg(
        F.sum("e").cast("long").alias("edits"),
        F.sum("r").cast("long").alias("reverts"),
        (F.sum("r") / F.sum("e")).cast("double").alias("revert_share"),
        F.count("user").alias("editors"),
        _count_if(F.col("user").isNotNull() & (F.col("r") > 0)).alias("reverters"),
    )


def editor_revert_profile(recent_changes: DataFrame) -> DataFrame:
    """Per editor: edits, reverts, vandalism reverts, articles, first and last edit."""
    ch = analysis_changes(recent_changes, "title", "user", types=EDIT_TYPES).where(F.col("user").isNotNull())
    return ch.groupBy("user").agg(
        F.count(F.lit(1)).alias("edits"),
        _count_if(F.col("is_revert")).alias("reverts"),
        _count_if(F.col("is_vandalism_revert")).alias("vandalism_reverts"),
        F.countDistinct("title").alias("articles"),
        F.min("ts").alias("first_edit"),
        F.max("ts").alias("last_edit"),
    )


def tag_frequency(recent_changes: DataFrame) -> DataFrame:
    """Per distinct tag (as given): changes carrying it, and how many are reverts."""
    revert, _ = revert_flags(recent_changes["comment"], recent_changes["tags"])
    ch = first_copies(recent_changes, tags=F.array_distinct(recent_changes["tags"]), is_revert=revert)
    tagged = ch.select(F.explode("tags").alias("tag"), "is_revert").where(
        F.col("tag").isNotNull()
    )
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("changes"), _count_if(F.col("is_revert")).alias("revert_changes")
    )


def keyword_hit_counts(recent_changes: DataFrame) -> DataFrame:
    """For each default keyword: landed changes (one per rcid) it matches.

    All counts come from one pass, in which each change carries one bit per
    keyword; the wide row is then unpivoted.
    """
    sets = [("tag", kw.TAG_KEYWORDS), ("summary", kw.SUMMARY_KEYWORDS), ("vandalism", kw.VANDALISM_KEYWORDS)]
    bits, aggs, stack = F.lit(0).cast("long"), [], []
    for i, (name, words) in enumerate(sets):
        for j, word in enumerate(words):
            alias = f"c_{i}_{j}"
            hit = kw.tags_match(F.col("tags"), [word]) if name == "tag" else kw.text_matches(F.col("comment"), [word])
            bit = F.lit(1 << len(stack)).cast("long")
            bits = bits + F.when(hit, bit).otherwise(F.lit(0))
            aggs.append(_count_if(F.col("hits").bitwiseAND(bit) != 0).alias(alias))
            stack.append((name, word, alias))
    wide = first_copies(recent_changes, hits=bits).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("keyword_set"), F.lit(w).alias("keyword"), F.col(a).alias("matches"))
                for n, w, a in stack
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.keyword_set", "r.keyword", F.col("r.matches").cast("long").alias("matches"))


def namespace_type_breakdown(recent_changes: DataFrame) -> DataFrame:
    """Landed rows and distinct changes by namespace, type and bot flag."""
    df = recent_changes.withColumn("is_bot", is_bot(F.col("bot")))
    per_rcid = df.groupBy("ns", "type", "is_bot", "rcid").agg(F.count(F.lit(1)).alias("n"))
    return per_rcid.groupBy("ns", "type", "is_bot").agg(
        F.sum("n").cast("long").alias("rows"), F.count("rcid").alias("changes")
    )


def bot_edit_share_daily(recent_changes: DataFrame) -> DataFrame:
    """Per UTC day: article edits (one per rcid, bots included) and the bot share."""
    article_edit = (F.col("ns") == 0) & F.col("type").isin(*EDIT_TYPES)
    day = F.when(article_edit, F.to_date(parse_feed_timestamp(F.col("timestamp"))))
    ch = first_copies(recent_changes, day=day, is_bot=is_bot(F.col("bot"))).where(F.col("day").isNotNull())
    return (
        ch.groupBy("day")
        .agg(F.count(F.lit(1)).alias("edits"), _count_if(F.col("is_bot")).alias("bot_edits"))
        .withColumn("bot_share", (F.col("bot_edits") / F.col("edits")).cast("double"))
    )


def anonymous_revert_share(recent_changes: DataFrame) -> DataFrame:
    """Per UTC day: reverts, reverts by anonymous editors, reverts by hidden names."""
    ch = analysis_changes(recent_changes, "anon", "user").where(F.col("is_revert"))
    return ch.groupBy("day").agg(
        F.count(F.lit(1)).alias("reverts"),
        _count_if(F.col("anon").isNotNull()).alias("anon_reverts"),
        _count_if(F.col("user").isNull()).alias("hidden_user_reverts"),
    )


def late_arrivals_daily(recent_changes: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    """Per UTC landing day: rows, rows landed later than the threshold, largest lag."""
    df = recent_changes.withColumn("ts", parse_feed_timestamp(F.col("timestamp"))).where(F.col("ts").isNotNull())
    lag_us = epoch_micros(F.col("received_at")) - epoch_micros(F.col("ts"))
    df = df.withColumn("_lag", lag_us)
    return df.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("_lag") > F.lit(int(threshold_seconds * 1_000_000))).alias("late_rows"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def name_variant_groups(recent_changes: DataFrame) -> DataFrame:
    """Titles and editor names whose spellings differ only in case, blanks or underscores."""
    parts = []
    for kind, col in (("title", "title"), ("user", "user")):
        raw = recent_changes.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw")).agg(
            F.count(F.lit(1)).alias("n")
        )
        grouped = (
            raw.groupBy(normal_form(F.col("raw")).alias("normal_form"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
            .where(F.col("variants") >= 2)
            .select(F.lit(kind).alias("kind"), "normal_form", "variants", "rows")
        )
        parts.append(grouped)
    return parts[0].unionByName(parts[1])


def revert_spike_alerts(recent_changes: DataFrame, min_reverts: int = 5, factor: float = 5.0) -> DataFrame:
    """Article-hours whose revert count jumps far above the trailing week.

    Reverts are first counted per (article, hour), so the trailing-week window
    runs over at most one row per hour of an article's history.
    """
    rv = analysis_changes(recent_changes, "title").where(F.col("is_revert"))
    hourly = rv.groupBy(F.col("title").alias("article"), hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("reverts")
    )
    hour_index = F.floor(epoch_micros(F.col("hour")) / F.lit(3_600_000_000))
    w = Window.partitionBy("article").orderBy(hour_index).rangeBetween(-168, -1)
    out = hourly.withColumn("baseline", (F.coalesce(F.sum("reverts").over(w), F.lit(0)) / F.lit(168.0)))
    return out.where(
        (F.col("reverts") >= F.lit(min_reverts)) & (F.col("reverts") >= F.lit(factor) * F.col("baseline"))
    ).select("article", "hour", "reverts", F.col("baseline").cast("double"))


# ---------------------------------------------------------------- history


def top_reverted_articles(countable: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles with the most countable reverts in each ISO week."""
    weekly = (
        countable.where(F.col("article").isNotNull())
        .groupBy(iso_week_monday(F.col("timestamp")).alias("week"), "article")
        .agg(F.count(F.lit(1)).alias("reverts"))
    )
    w = Window.partitionBy("week").orderBy(F.col("reverts").desc(), F.col("article"))
    return (
        weekly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week", F.col("rank").cast("int"), "article", "reverts")
    )


def top_reverters(countable: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` editors with the most countable reverts, with their article counts."""
    per_article = (
        countable.where(F.col("user").isNotNull())
        .groupBy("user", "article")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_article.groupBy("user").agg(
        F.sum("n").cast("long").alias("reverts"), F.count("article").alias("articles")
    )
    order = [F.col("reverts").desc(), F.col("user")]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user", "reverts", "articles")


def consolidated_burst_histogram(actions: DataFrame) -> DataFrame:
    """Consolidated actions by burst size; the reverts column sums to the countable rows."""
    return actions.groupBy("raw_revert_count").agg(
        F.count(F.lit(1)).alias("actions"),
        (F.count(F.lit(1)) * F.col("raw_revert_count")).cast("long").alias("reverts"),
    )


GAP_BUCKETS = (("0", 0), ("<=5m", 300), ("<=1h", 3600), ("<=24h", 86400), ("<=7d", 604800))


def revert_gap_histogram(previous: DataFrame) -> DataFrame:
    """Gaps between an editor's consecutive countable reverts on an article, bucketed."""
    gap = (epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))) / F.lit(1_000_000.0)
    label = F.when(gap == 0, F.lit("0"))
    for name, bound in GAP_BUCKETS[1:]:
        label = label.when(gap <= bound, F.lit(name))
    label = label.otherwise(F.lit(">7d"))
    return (
        previous.where(F.col("prev_timestamp").isNotNull())
        .groupBy(label.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("gaps"))
    )


def history_duplicate_revids(history: DataFrame) -> DataFrame:
    """Revisions stored more than once: copies, and how many distinct rows they form."""
    cols = ["article", "user", "revid", "old_revid", "timestamp", "is_vandalism", "comment"]
    distinct_rows = history.where(F.col("revid").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("revid")
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )


def format_timestamps(history: DataFrame) -> DataFrame:
    """Every stored revert time rendered as the report's UTC text."""
    return history.select("revid", "timestamp", format_report_time(F.col("timestamp")).alias("text"))


def article_conflict_summary(countable: DataFrame, three_cases: DataFrame, mutual_cases: DataFrame) -> DataFrame:
    """Per article: countable reverts, reverters, cases of each kind, last revert."""
    per_user = (
        countable.where(F.col("article").isNotNull())
        .groupBy("article", "user")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("t"))
    )
    base = per_user.groupBy("article").agg(
        F.sum("n").cast("long").alias("countable_reverts"),
        F.count("user").alias("reverters"),
        F.max("t").alias("last_revert_time"),
    )
    three = three_cases.groupBy("article").agg(F.count(F.lit(1)).alias("three_revert_cases"))
    mutual = mutual_cases.groupBy("article").agg(F.count(F.lit(1)).alias("mutual_cases"))
    return (
        base.join(three, "article", "left")
        .join(mutual, "article", "left")
        .select(
            "article",
            "countable_reverts",
            "reverters",
            F.coalesce(F.col("three_revert_cases"), F.lit(0)).cast("long").alias("three_revert_cases"),
            F.coalesce(F.col("mutual_cases"), F.lit(0)).cast("long").alias("mutual_cases"),
            "last_revert_time",
        )
    )


def user_conflict_summary(countable: DataFrame, three_cases: DataFrame, mutual_cases: DataFrame) -> DataFrame:
    """Per editor: countable reverts, cases of each kind, articles in conflict."""
    base = countable.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("countable_reverts")
    )
    none, one = F.lit(0), F.lit(1)
    sides = mutual_cases.select(F.explode(F.array("user_a", "user_b")).alias("user"), "article", none.alias("three"), one.alias("mutual"))
    cases = three_cases.select("user", "article", one.alias("three"), none.alias("mutual")).unionByName(sides).where(F.col("user").isNotNull())
    # Per article first: that leaves few rows to shuffle, and each article counts once.
    per_article = cases.groupBy("user", "article").agg(F.sum("three").alias("three"), F.sum("mutual").alias("mutual"))
    found = per_article.groupBy("user").agg(
        F.sum("three").alias("three_revert_cases"), F.sum("mutual").alias("mutual_cases"), F.count("article").alias("articles_in_conflict")
    )
    out = base.join(found, "user", "left")
    return out.select(
        "user",
        "countable_reverts",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("three_revert_cases", "mutual_cases", "articles_in_conflict")
        ],
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_reverters(countable: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per article: estimated distinct reverting editors, from an HLL sketch.

    The DataSketches HLL sketch keeps exact coupon lists while a set is small
    and a fixed 2^lg_k-register array beyond (about 1.6% relative error at
    lg_k 12), so memory per article is bounded and small sets count exactly.
    Sketches merge across partitions, so the aggregate is partial map-side.
    """
    return (
        countable.where(F.col("article").isNotNull())
        .groupBy("article")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("double").alias("reverters"))
    )


def approx_revert_gap_quantiles(previous: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per article: the number of gaps and approximate median and 90th percentile."""
    gaps = previous.where(F.col("prev_timestamp").isNotNull() & F.col("article").isNotNull()).select(
        "article",
        ((epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))) / F.lit(1_000_000.0)).alias(
            "gap"
        ),
    )
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return gaps.groupBy("article").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "article", "gaps", F.col("_q")[0].cast("double").alias("p50_seconds"), F.col("_q")[1].cast("double").alias("p90_seconds")
    )


def heavy_hitter_articles(recent_changes: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all landed rows, with their counts.

    Counts are exact (map-side combined per title), which is within any error
    bound. The total row count is one scalar action (it reads no columns)
    that fixes the threshold of the lazy result.
    """
    counts = recent_changes.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    total = recent_changes.count()
    return counts.where(F.col("n") >= F.lit(share * total)).select("title", F.col("n").cast("double").alias("est_count"))


def approx_daily_distinct_editors(recent_changes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day of usable edit times: estimated distinct editor names (HLL sketch)."""
    df = recent_changes.withColumn("ts", parse_feed_timestamp(F.col("timestamp"))).where(F.col("ts").isNotNull())
    return df.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("double").alias("editors")
    )


# ---------------------------------------------------------------- poll responses


def response_status_daily(validated: DataFrame) -> DataFrame:
    """Per UTC request day and status: responses and the changes they returned."""
    return validated.groupBy(F.to_date("requested_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("changes").cast("long").alias("changes")
    )


def poll_overlap(scanned: DataFrame) -> DataFrame:
    """Per ok response: its changes, how many an earlier response already returned.

    ``scanned`` is the outer scan (an ok response with no changes gives one
    row with NULL position). Responses are ordered by (requested_at,
    response_id); the first response of each rcid comes from one window, so
    bodies are read once and no response is compared with all earlier ones.
    """
    order = F.struct("requested_at", "response_id")
    # Changes without an rcid are never repeats; their response deals them out.
    same_change = Window.partitionBy("rcid", F.when(F.col("rcid").isNull(), F.col("response_id")))
    el = scanned.select("response_id", "requested_at", "position", "rcid").withColumn("_first", F.min(order).over(same_change))
    repeated = F.col("rcid").isNotNull() & (order > F.col("_first"))
    per = el.groupBy("response_id", "requested_at").agg(
        F.count("position").alias("changes"), _count_if(F.col("position").isNotNull() & repeated).alias("repeated")
    )
    return per.select(
        "response_id",
        "requested_at",
        F.col("changes").cast("long"),
        F.col("repeated").cast("long"),
        (F.col("changes") - F.col("repeated")).cast("long").alias("new_changes"),
    )


def response_spans(scanned: DataFrame) -> DataFrame:
    """The earliest and latest usable change time of each response that has one."""
    return (
        scanned.withColumn("ts", parse_feed_timestamp(F.col("timestamp")))
        .where(F.col("ts").isNotNull())
        .groupBy("response_id", "requested_at")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def gaps_between(spans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gaps between consecutive responses; ``keep`` carries columns of the later one along."""
    seq = sequence_in_key(spans, [], "requested_at", tiebreak=["response_id"], carry=["response_id", "last_ts"])
    gaps = seq.where(F.col("prev_response_id").isNotNull() & (F.col("first_ts") > F.col("prev_last_ts")))
    seconds = (epoch_micros(F.col("first_ts")) - epoch_micros(F.col("prev_last_ts"))) / 1_000_000
    return gaps.select(
        "prev_response_id",
        F.col("response_id").alias("next_response_id"),
        F.col("prev_last_ts").alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
        seconds.cast("long").alias("gap_seconds"),
        *keep,
    )


def poll_gaps(scanned: DataFrame) -> DataFrame:
    """Stretches no poll covered: where a response's earliest change is later
    than the previous covered response's latest one.

    The previous response is found per request day and stitched across days,
    so the ordering never runs in a single task.
    """
    return gaps_between(response_spans(scanned))


# DuckDB statements of what the summaries return, over views named after the
# landed tables; independent checks of the Spark plans.
_SQL_COUNTABLE = "(SELECT * FROM revert_events WHERE is_vandalism = FALSE AND timestamp IS NOT NULL)"
_SQL_CH = feed_sql.SQL_ANALYSIS_CHANGES
_SQL_TS = feed_sql.SQL_FEED_TS
_SQL_BOT = "(bot IS NOT NULL AND bot <> 'false')"

ARTICLE_REVERT_DAILY_SQL = f"""SELECT title AS article, day, count(*) AS edits, count(*) FILTER (is_revert) AS reverts,
  count(*) FILTER (is_vandalism_revert) AS vandalism_reverts
FROM {_SQL_CH} WHERE type IN ('edit', 'new') GROUP BY 1, 2"""
ARTICLE_REVERT_RATES_SQL = f"""SELECT title AS article, count(*) AS edits, count(*) FILTER (is_revert) AS reverts,
  CAST(count(*) FILTER (is_revert) AS DOUBLE) / count(*) AS revert_share, count(DISTINCT "user") AS editors,
  count(DISTINCT "user") FILTER (is_revert) AS reverters
FROM {_SQL_CH} WHERE type IN ('edit', 'new') GROUP BY 1"""
EDITOR_REVERT_PROFILE_SQL = f"""SELECT "user", count(*) AS edits, count(*) FILTER (is_revert) AS reverts,
  count(*) FILTER (is_vandalism_revert) AS vandalism_reverts, count(DISTINCT title) AS articles,
  min(ts) AS first_edit, max(ts) AS last_edit
FROM {_SQL_CH} WHERE type IN ('edit', 'new') AND "user" IS NOT NULL GROUP BY 1"""
TAG_FREQUENCY_SQL = f"""SELECT tag, count(*) AS changes, count(*) FILTER (r) AS revert_changes
FROM (SELECT unnest(list_distinct(tags)) AS tag, {feed_sql.SQL_IS_REVERT} AS r FROM {feed_sql.SQL_DEDUPED})
WHERE tag IS NOT NULL GROUP BY 1"""
KEYWORD_HIT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS keyword_set, '{w}' AS keyword, count(*) FILTER ("
    + (
        f"len(list_filter(coalesce(tags, []), lambda t: coalesce(contains(lower(t), '{w}'), false))) > 0"
        if name == "tag"
        else f"contains(lower(coalesce(comment, '')), '{w}')"
    )
    + f") AS matches FROM {feed_sql.SQL_DEDUPED}"
    for name, words in (("tag", kw.TAG_KEYWORDS), ("summary", kw.SUMMARY_KEYWORDS), ("vandalism", kw.VANDALISM_KEYWORDS))
    for w in words
)
NAMESPACE_TYPE_BREAKDOWN_SQL = f"""SELECT ns, type, {_SQL_BOT} AS is_bot, count(*) AS "rows", count(DISTINCT rcid) AS changes
FROM recent_changes GROUP BY 1, 2, 3"""
BOT_EDIT_SHARE_DAILY_SQL = f"""SELECT CAST({_SQL_TS} AS DATE) AS day, count(*) AS edits, count(*) FILTER ({_SQL_BOT}) AS bot_edits,
  CAST(count(*) FILTER ({_SQL_BOT}) AS DOUBLE) / count(*) AS bot_share
FROM {feed_sql.SQL_DEDUPED} WHERE {_SQL_TS} IS NOT NULL AND ns = 0 AND type IN ('edit', 'new') GROUP BY 1"""
ANONYMOUS_REVERT_SHARE_SQL = f"""SELECT day, count(*) AS reverts, count(*) FILTER (anon IS NOT NULL) AS anon_reverts,
  count(*) FILTER ("user" IS NULL) AS hidden_user_reverts
FROM {_SQL_CH} WHERE is_revert GROUP BY 1"""
LATE_ARRIVALS_DAILY_SQL = f"""SELECT CAST(received_at AS DATE) AS received_day, count(*) AS "rows",
  count(*) FILTER (epoch_us(received_at) - epoch_us({_SQL_TS}) > 3600000000) AS late_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us({_SQL_TS})) / 1000000) AS BIGINT) AS max_lag_seconds
FROM recent_changes WHERE {_SQL_TS} IS NOT NULL GROUP BY 1"""
NAME_VARIANT_GROUPS_SQL = """WITH v AS (
  SELECT 'title' AS kind, title AS raw, count(*) AS n FROM recent_changes WHERE title IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'user', "user", count(*) FROM recent_changes WHERE "user" IS NOT NULL GROUP BY 2)
SELECT kind, lower(regexp_replace(replace(raw, '_', ' '), '^\\s+|\\s+$', '', 'g')) AS normal_form,
       count(*) AS variants, sum(n) AS "rows"
FROM v GROUP BY 1, 2 HAVING count(*) >= 2"""
TOP_REVERTED_ARTICLES_SQL = f"""SELECT week, CAST(rk AS INT) AS rank, article, reverts FROM (
  SELECT week, article, reverts, row_number() OVER (PARTITION BY week ORDER BY reverts DESC, article) AS rk
  FROM (SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week, article, count(*) AS reverts
        FROM {_SQL_COUNTABLE} WHERE article IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 10"""
TOP_REVERTERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY reverts DESC, "user") AS INT) AS rank, "user", reverts, articles
FROM (SELECT "user", count(*) AS reverts, count(DISTINCT article) AS articles
      FROM {_SQL_COUNTABLE} WHERE "user" IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20"""
HISTORY_DUPLICATE_REVIDS_SQL = """SELECT revid, count(*) AS copies,
  count(DISTINCT (article, "user", revid, old_revid, timestamp, is_vandalism, comment)) AS variants
FROM revert_events WHERE revid IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
FORMAT_TIMESTAMPS_SQL = "SELECT revid, timestamp, strftime(timestamp, '%Y-%m-%d %H:%M:%S (UTC)') AS text FROM revert_events"
HEAVY_HITTER_ARTICLES_SQL = """SELECT title, CAST(n AS DOUBLE) AS est_count
FROM (SELECT title, count(*) AS n FROM recent_changes GROUP BY 1)
WHERE n >= 0.01 * (SELECT count(*) FROM recent_changes)"""
_SQL_DEDUPED_REVERTS = f"""(SELECT rcid, title, revid, "user", {_SQL_TS} AS ts, old_revid FROM {feed_sql.SQL_DEDUPED}
  WHERE ns = 0 AND {feed_sql.SQL_NOT_BOT} AND {feed_sql.SQL_IS_REVERT} AND {_SQL_TS} IS NOT NULL)"""
# The trailing week as a correlated sum, a different method from the window it checks.
REVERT_SPIKE_ALERTS_SQL = f"""WITH h AS (
  SELECT title AS article, date_trunc('hour', ts) AS hour, count(*) AS reverts FROM {_SQL_DEDUPED_REVERTS} GROUP BY 1, 2),
b AS (
  SELECT h.*, coalesce((SELECT sum(x.reverts) FROM h x WHERE x.article = h.article
                        AND x.hour >= h.hour - INTERVAL 168 HOUR AND x.hour < h.hour), 0) / 168.0 AS baseline
  FROM h)
SELECT article, hour, reverts, baseline FROM b WHERE reverts >= 5 AND reverts >= 5 * baseline"""

RESPONSE_STATUS_DAILY_SQL = f"""SELECT CAST(r.requested_at AS DATE) AS day, v.status, count(*) AS responses, sum(v.changes) AS changes
FROM ({responses_sql.VALIDATE_RESPONSES_SQL}) v JOIN rc_responses r USING (response_id) GROUP BY 1, 2"""
_SQL_TS_TEXT = "(CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END)"
POLL_GAPS_SQL = f"""WITH s AS (SELECT response_id, requested_at, min(t) AS first_ts, max(t) AS last_ts FROM (
    SELECT response_id, requested_at, {_SQL_TS_TEXT} AS t FROM (SELECT response_id, requested_at, json_extract_string(e, '$.timestamp') AS ts_text FROM {responses_sql.SQL_RESPONSE_ELEMENTS}))
  WHERE t IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, lag(response_id) OVER w AS prev_id, lag(last_ts) OVER w AS prev_last FROM s WINDOW w AS (ORDER BY requested_at, response_id))
SELECT prev_id AS prev_response_id, response_id AS next_response_id, prev_last AS gap_start, first_ts AS gap_end,
  CAST((epoch_us(first_ts) - epoch_us(prev_last)) / 1000000 AS BIGINT) AS gap_seconds
FROM o WHERE prev_id IS NOT NULL AND first_ts > prev_last"""
POLL_OVERLAP_SQL = """WITH r AS (SELECT response_id, requested_at, try(json(body)) AS j FROM rc_responses WHERE body IS NOT NULL),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j, '$.query.recentchanges') = 'ARRAY'),
el AS (SELECT response_id, requested_at, CAST(json_extract(e.unnest, '$.rcid') AS BIGINT) AS rcid
       FROM ok, unnest(CAST(json_extract(j, '$.query.recentchanges') AS JSON[])) AS e),
f AS (SELECT rcid, min((requested_at, response_id)) AS fst FROM el WHERE rcid IS NOT NULL GROUP BY 1),
c AS (SELECT el.response_id, count(*) AS n, count(*) FILTER (f.fst IS NOT NULL AND (el.requested_at, el.response_id) > f.fst) AS rep
      FROM el LEFT JOIN f USING (rcid) GROUP BY 1)
SELECT ok.response_id, ok.requested_at, coalesce(n, 0) AS changes, coalesce(rep, 0) AS repeated, coalesce(n, 0) - coalesce(rep, 0) AS new_changes
FROM ok LEFT JOIN c USING (response_id)"""

_SQL_THREE = history_sql.THREE_REVERT_CASES_SQL
_SQL_MUTUAL = mutual_sql.MUTUAL_REVERT_CASES_SQL
ARTICLE_CONFLICT_SUMMARY_SQL = f"""WITH base AS (
  SELECT article, count(*) AS countable_reverts, count(DISTINCT "user") AS reverters, max(timestamp) AS last_revert_time
  FROM {_SQL_COUNTABLE} WHERE article IS NOT NULL GROUP BY 1),
t AS (SELECT article, count(*) AS n FROM ({_SQL_THREE}) GROUP BY 1),
m AS (SELECT article, count(*) AS n FROM ({_SQL_MUTUAL}) GROUP BY 1)
SELECT base.article, countable_reverts, reverters, coalesce(t.n, 0) AS three_revert_cases,
       coalesce(m.n, 0) AS mutual_cases, last_revert_time
FROM base LEFT JOIN t ON t.article = base.article LEFT JOIN m ON m.article = base.article"""
USER_CONFLICT_SUMMARY_SQL = f"""WITH base AS (
  SELECT "user", count(*) AS countable_reverts FROM {_SQL_COUNTABLE} WHERE "user" IS NOT NULL GROUP BY 1),
three AS ({_SQL_THREE}),
sides AS (SELECT user_a AS "user", article FROM ({_SQL_MUTUAL}) UNION ALL SELECT user_b, article FROM ({_SQL_MUTUAL})),
t AS (SELECT "user", count(*) AS n FROM three GROUP BY 1),
m AS (SELECT "user", count(*) AS n FROM sides GROUP BY 1),
a AS (SELECT "user", count(DISTINCT article) AS n FROM (SELECT "user", article FROM three UNION ALL SELECT * FROM sides)
      WHERE "user" IS NOT NULL AND article IS NOT NULL GROUP BY 1)
SELECT base."user", countable_reverts, coalesce(t.n, 0) AS three_revert_cases, coalesce(m.n, 0) AS mutual_cases,
       coalesce(a.n, 0) AS articles_in_conflict
FROM base LEFT JOIN t ON t."user" = base."user" LEFT JOIN m ON m."user" = base."user" LEFT JOIN a ON a."user" = base."user"
"""
