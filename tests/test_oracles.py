"""Queries against their DuckDB statements over the landed tables.

Runs at the smallest scale, and on the copy with nulls, repeated rows and
repeated keys for the queries whose result does not depend on which of
several copies landed at the same instant is kept.
"""

from collections import Counter

import duckdb
import pytest

from revertscope.operators import feed, history, mutual, stats, targets
from revertscope.plans import jobs
from tests.helpers import bag

TABLES = ("recent_changes", "rc_responses", "revert_events")

HISTORY_SQL = {
    "countable_reverts": history.COUNTABLE_REVERTS_SQL,
    "previous_revert": history.PREVIOUS_REVERT_SQL,
    "session_ids": history.SESSION_IDS_SQL,
    "rolling_revert_count": history.ROLLING_REVERT_COUNT_SQL,
    "three_revert_cases": history.THREE_REVERT_CASES_SQL,
    "three_revert_cases_consolidated": history.THREE_REVERT_CASES_CONSOLIDATED_SQL,
    "current_three_revert_cases": history.CURRENT_THREE_REVERT_CASES_SQL,
    "consolidate_reverts": history.CONSOLIDATE_REVERTS_SQL,
    "revert_pairs": mutual.REVERT_PAIRS_SQL,
    "pair_stats": mutual.PAIR_STATS_SQL,
    "mutual_revert_cases": mutual.MUTUAL_REVERT_CASES_SQL,
    "mutual_revert_cases_per_user": mutual.MUTUAL_REVERT_CASES_PER_USER_SQL,
    "mutual_pairs_across_articles": mutual.MUTUAL_PAIRS_ACROSS_ARTICLES_SQL,
    "top_reverted_articles": stats.TOP_REVERTED_ARTICLES_SQL,
    "top_reverters": stats.TOP_REVERTERS_SQL,
    "history_duplicate_revids": stats.HISTORY_DUPLICATE_REVIDS_SQL,
    "format_timestamps": stats.FORMAT_TIMESTAMPS_SQL,
    "consolidated_burst_histogram": history.CONSOLIDATED_BURST_HISTOGRAM_SQL,
    "revert_gap_histogram": history.REVERT_GAP_HISTOGRAM_SQL,
    "article_conflict_summary": stats.ARTICLE_CONFLICT_SUMMARY_SQL,
    "user_conflict_summary": stats.USER_CONFLICT_SUMMARY_SQL,
}
FEED_SQL = {
    "filter_namespace": feed.FILTER_NAMESPACE_SQL,
    "filter_bots": feed.FILTER_BOTS_SQL,
    "parse_timestamps": feed.PARSE_TIMESTAMPS_SQL,
    "classify_changes": feed.CLASSIFY_CHANGES_SQL,
    "revert_signal_breakdown": feed.REVERT_SIGNAL_BREAKDOWN_SQL,
    "extract_reverts": feed.EXTRACT_REVERTS_SQL,
    "latest_changes": feed.LATEST_CHANGES_SQL,
    "namespace_type_breakdown": stats.NAMESPACE_TYPE_BREAKDOWN_SQL,
    "late_arrivals_daily": stats.LATE_ARRIVALS_DAILY_SQL,
    "name_variant_groups": stats.NAME_VARIANT_GROUPS_SQL,
    "heavy_hitter_articles": stats.HEAVY_HITTER_ARTICLES_SQL,
    "missing_parent_revisions": targets.MISSING_PARENT_REVISIONS_SQL,
    "response_status_daily": stats.RESPONSE_STATUS_DAILY_SQL,
    "poll_gaps": stats.POLL_GAPS_SQL,
    "poll_overlap": stats.POLL_OVERLAP_SQL,
}
# These read one row per rcid; on the odd copy several copies land at the
# same instant with different contents, and either pick is correct.
DEDUPED_SQL = {
    "dedupe_changes": feed.DEDUPE_CHANGES_SQL,
    "article_revert_daily": stats.ARTICLE_REVERT_DAILY_SQL,
    "article_revert_rates": stats.ARTICLE_REVERT_RATES_SQL,
    "editor_revert_profile": stats.EDITOR_REVERT_PROFILE_SQL,
    "tag_frequency": stats.TAG_FREQUENCY_SQL,
    "keyword_hit_counts": stats.KEYWORD_HIT_COUNTS_SQL,
    "bot_edit_share_daily": stats.BOT_EDIT_SHARE_DAILY_SQL,
    "anonymous_revert_share": stats.ANONYMOUS_REVERT_SHARE_SQL,
    "revert_spike_alerts": stats.REVERT_SPIKE_ALERTS_SQL,
    "revert_targets": targets.REVERT_TARGETS_SQL,
    "revert_graph_edges": targets.REVERT_GRAPH_EDGES_SQL,
    "direct_mutual_reverts": targets.DIRECT_MUTUAL_REVERTS_SQL,
    "self_reverts": targets.SELF_REVERTS_SQL,
    "revert_latency": targets.REVERT_LATENCY_SQL,
}

CASES = [(ds, name) for ds in ("sf0.001", "odd") for name in sorted({**HISTORY_SQL, **FEED_SQL})]
CASES += [("sf0.001", name) for name in sorted(DEDUPED_SQL)]
ALL_SQL = {**HISTORY_SQL, **FEED_SQL, **DEDUPED_SQL}

_connections = {}


def _duck(base):
    if base not in _connections:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
        _connections[base] = con
    return _connections[base]


def _rounded(rows):
    def h(v):
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, float):
            return round(v, 9)
        return v

    return Counter(tuple(h(v) for v in r) for r in rows)


@pytest.mark.parametrize("dataset,name", CASES)
def test_matches_duckdb(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    got = _rounded(getattr(jobs, name)(spark, base).collect())
    expected = _rounded(_duck(base).sql(ALL_SQL[name]).fetchall())
    assert got == expected


def test_bag_helper_handles_lists(spark):
    df = spark.createDataFrame([(1, ["a"]), (1, ["a"])], "x int, t array<string>")
    assert bag(df) == Counter({(1, ("a",)): 2})
