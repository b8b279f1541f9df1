"""Graph jobs against plain-Python versions, and sketches against exact counts."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from revertscope.functions.timestamps import parse_feed_timestamp
from revertscope.operators import history, stats
from revertscope.sources import read_recent_changes, read_revert_events


def _parse(ts):
    try:
        if ts is None or len(ts) != 20:
            return None
        return dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _python_chains(rows):
    """Revert chains over change dicts, one per rcid, in plain Python."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"],)):
        first.setdefault(r["rcid"], r)
    changes = list(first.values())
    flags = {}
    for c in changes:
        tags = " ".join(t.lower() for t in (c["tags"] or []) if t is not None)
        comment = (c["comment"] or "").lower()
        by_tag = any(k in tags for k in ("mw-rollback", "mw-undo", "mw-reverted", "rollback", "revert"))
        by_sum = any(k in comment for k in ("revert", "reverted", "undo", "undid", "rv", "restore", "restored"))
        ok = c["ns"] == 0 and (c["bot"] is None or c["bot"] == "false") and _parse(c["timestamp"]) is not None
        flags[c["rcid"]] = ok and (by_tag or by_sum)
    parent = {}
    for c in sorted(changes, key=lambda c: (0 if c["type"] in ("edit", "new") else 1, c["rcid"])):
        if c["revid"] != 0:
            parent.setdefault(c["revid"], c)
    out = {}
    for c in changes:
        if not flags[c["rcid"]]:
            continue
        depth, root, path, cur = 1, c["revid"], {c["revid"]}, c
        while True:
            p = parent.get(cur["old_revid"]) if cur["old_revid"] != 0 else None
            if p is None or not flags[p["rcid"]] or p["revid"] in path:
                break
            depth, root, cur = depth + 1, p["revid"], p
            path.add(p["revid"])
        out[c["rcid"]] = (depth, root)
    return out


@pytest.fixture(scope="module")
def odd_countable(spark, data_root):
    return history.countable_reverts(read_revert_events(spark, f"{data_root}/odd")).cache()


def test_approx_distinct_reverters_within_ten_percent(odd_countable):
    exact = {
        r.article: r.n
        for r in odd_countable.where("article IS NOT NULL").groupBy("article").agg(F.countDistinct("user").alias("n")).collect()
    }
    got = {r.article: r.reverters for r in stats.approx_distinct_reverters(odd_countable).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.1 * n, a


def test_approx_daily_editors_within_five_percent(spark, data_root):
    rc = read_recent_changes(spark, f"{data_root}/sf0.01")
    exact = {
        r.day: r.n
        for r in rc.withColumn("ts", parse_feed_timestamp(F.col("timestamp")))
        .where("ts IS NOT NULL")
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.countDistinct("user").alias("n"))
        .collect()
    }
    got = {r.day: r.editors for r in stats.approx_daily_distinct_editors(rc).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_gap_quantiles_rank_within_tolerance(odd_countable):
    prev = history.previous_revert(odd_countable).where("prev_timestamp IS NOT NULL AND article IS NOT NULL")
    gaps = defaultdict(list)
    for r in prev.collect():
        gaps[r.article].append((r.timestamp - r.prev_timestamp).total_seconds())
    got = {r.article: r for r in stats.approx_revert_gap_quantiles(history.previous_revert(odd_countable)).collect()}
    assert set(got) == set(gaps)
    for a, values in gaps.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        assert got[a].gaps == n
        for q, v in ((0.5, got[a].p50_seconds), (0.9, got[a].p90_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_heavy_hitters_bounds(spark, data_root):
    rc = read_recent_changes(spark, f"{data_root}/odd")
    n = rc.count()
    counts = {r.title: r["count"] for r in rc.groupBy("title").count().collect()}
    got = {r.title: r.est_count for r in stats.heavy_hitter_articles(rc).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(got[t] - counts[t]) <= 0.005 * n for t in got)
