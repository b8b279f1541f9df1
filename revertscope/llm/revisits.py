"""Resolving "not modified" revisit records of a web archive to what they stand for.

A crawler that gets the answer 304 stores a revisit record with headers only.
Its content is that of the latest full response before it for the same page, as
an as-of join by canonical URL finds. The validators (entity tag or modification
date) must agree; then the revisit's headers update those of the response, except
headers that describe the stored body or a single connection.

The join runs per URL and day. Only each day's last response is handed on to
later days, so a page that is captured very often is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that say nothing about the stored response.
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host in lower case and without default port, path and query; the scheme and the fragment do not count.

    Text without a scheme and host is only trimmed; null stays null.
    """
    whole = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    part = lambda i: F.regexp_extract(whole, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/?]+)(.*)$", i)
    rest = F.when(part(2).startswith("/"), part(2)).otherwise(F.concat(F.lit("/"), part(2)))
    return F.when(part(1) != "", F.concat(F.lower(F.regexp_replace(part(1), r":(80|443)$", "")), rest)).otherwise(whole)


def parse_headers(block: Column) -> Column:
    """Lines ``name: value`` as an array of ``name`` (in lower case) and ``value``; other lines are ignored."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n", -1), lambda x: x.rlike(r"^[^:\s]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]+:", "")).alias("value"),
    ))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda x: x["name"] == name), F.lit(0))["value"]


def _validators(headers: Column) -> Column:
    """Entity tags are compared weakly, so the mark of a weak one is dropped."""
    return F.struct(F.regexp_replace(_header(headers, "etag"), "^W/", "").alias("etag"), _header(headers, "last-modified").alias("modified"))


def merge_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, those that ``fresh`` gives anew replaced, and its further ones; not :data:`NOT_MERGED`."""
    allowed = F.filter(fresh, lambda x: ~x["name"].isin(*NOT_MERGED))
    return F.concat(F.filter(stored, lambda x: ~F.array_contains(F.transform(allowed, lambda y: y["name"]), x["name"])), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: what it stands for.

    ``captures`` has ``record_id, url, captured_at, kind`` (``response`` or
    ``revisit``) and ``headers`` (text); record ids are unique. Further columns are ignored.

    Returns ``record_id, page, captured_at, outcome, response_id, headers``.
    ``outcome`` is ``resolved``; ``mismatch`` if both records have entity tags, or
    else modification dates, that differ; or ``unresolved`` if no response is strictly
    earlier, or URL or time is null. Only resolved ones have a response and merged
    headers. Of responses at one time the one with the greatest id counts.
    """
    rows = captures.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", F.col("kind").alias("kind"),
        parse_headers(F.col("headers")).alias("headers"),
    )
    placed = rows.where(F.col("page").isNotNull() & F.col("captured_at").isNotNull()).withColumn("day", F.to_date("captured_at"))
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "headers"))

    days = placed.where(F.col("kind") == "response").groupBy("page", "day").agg(
        F.max_by(F.struct("captured_at", "record_id", "headers"), F.struct("captured_at", "record_id")).alias("last")
    )
    asked = placed.select("page", "day").distinct().join(days, ["page", "day"], "left")
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = asked.select("page", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))

    # At one time revisits come first, so that they do not see a response of the same time.
    same_day = Window.partitionBy("page", "day").orderBy("captured_at", F.col("kind") == "response", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("seen", F.last(response, ignorenulls=True).over(same_day)).where(F.col("kind") == "revisit")
        .join(earlier, ["page", "day"]).withColumn("response", F.coalesce("seen", "carried"))
    )
    own, stored = _validators(F.col("headers")), _validators(F.col("response.headers"))
    differs = F.coalesce(own["etag"] != stored["etag"], own["modified"] != stored["modified"], F.lit(False))
    outcome = F.when(F.col("response").isNull(), "unresolved").when(differs, "mismatch").otherwise("resolved")
    resolved = found.withColumn("outcome", outcome)
    match = F.col("outcome") == "resolved"
    return resolved.select(
        "record_id", "page", "captured_at", "outcome", F.when(match, F.col("response.record_id")).alias("response_id"),
        F.when(match, merge_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
    ).unionByName(
        rows.where((F.col("kind") == "revisit") & (F.col("page").isNull() | F.col("captured_at").isNull()))
        .select("record_id", "page", "captured_at", F.lit("unresolved").alias("outcome")), allowMissingColumns=True,
    )


def with_payloads(resolved: DataFrame, captures: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the response's payload to every resolved revisit; null for the others."""
    bodies = captures.where(F.col("kind") == "response").select(F.col("record_id").alias("response_id"), payload)
    return resolved.where(F.col("response_id").isNotNull()).join(bodies, "response_id", "left").unionByName(
        resolved.where(F.col("response_id").isNull()), allowMissingColumns=True
    )
