"""Ready-to-run jobs: each reads the landed tables under ``base_dir`` and
returns its result DataFrame (lazy; nothing is collected).

``base_dir`` holds ``recent_changes.parquet``, ``rc_responses.parquet`` and
``revert_events.parquet``. Jobs that write tables live in
:mod:`revertscope.plans.maintenance`, :mod:`revertscope.plans.batch` and
:mod:`revertscope.streaming.jobs`, and take their target paths explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revertscope.operators import evidence, feed, graph, history, mutual, report, stats, targets
from revertscope.plans import batch, maintenance
from revertscope.sources import read_rc_responses, read_recent_changes, read_revert_events
from revertscope.sources.responses import scan_responses as _scan
from revertscope.sources.responses import validate_responses as _validate


def _countable(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.countable_reverts(read_revert_events(spark, base_dir))


# ------------------------------------------------------------- feed


def filter_namespace(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.filter_namespace(read_recent_changes(spark, base_dir))


def filter_bots(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.filter_bots(read_recent_changes(spark, base_dir))


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.parse_timestamps(read_recent_changes(spark, base_dir))


def dedupe_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.dedupe_changes(read_recent_changes(spark, base_dir))


def classify_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.classify_changes(read_recent_changes(spark, base_dir))


def revert_signal_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.revert_signal_breakdown(read_recent_changes(spark, base_dir))


def extract_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.extract_reverts(read_recent_changes(spark, base_dir))


def quarantine_bad_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects; the good rows are the first element of the operator's result."""
    return feed.quarantine_bad_changes(read_recent_changes(spark, base_dir))[1]


def latest_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.latest_changes(read_recent_changes(spark, base_dir))


def article_revert_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.article_revert_daily(read_recent_changes(spark, base_dir))


def article_revert_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.article_revert_rates(read_recent_changes(spark, base_dir))


def editor_revert_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.editor_revert_profile(read_recent_changes(spark, base_dir))


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.tag_frequency(read_recent_changes(spark, base_dir))


def keyword_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.keyword_hit_counts(read_recent_changes(spark, base_dir))


def namespace_type_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.namespace_type_breakdown(read_recent_changes(spark, base_dir))


def bot_edit_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.bot_edit_share_daily(read_recent_changes(spark, base_dir))


def anonymous_revert_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.anonymous_revert_share(read_recent_changes(spark, base_dir))


def late_arrivals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.late_arrivals_daily(read_recent_changes(spark, base_dir))


def name_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.name_variant_groups(read_recent_changes(spark, base_dir))


def revert_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.revert_spike_alerts(read_recent_changes(spark, base_dir))


def heavy_hitter_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.heavy_hitter_articles(read_recent_changes(spark, base_dir))


def approx_daily_distinct_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_daily_distinct_editors(read_recent_changes(spark, base_dir))


# ------------------------------------------------------------- who reverted whom


def revert_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.revert_targets(read_recent_changes(spark, base_dir))


def revert_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.revert_graph_edges(revert_targets(spark, base_dir))


def direct_mutual_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.direct_mutual_reverts(revert_targets(spark, base_dir))


def self_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.self_reverts(revert_targets(spark, base_dir))


def revert_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.revert_latency(revert_targets(spark, base_dir))


def revert_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.revert_chains(read_recent_changes(spark, base_dir))


def missing_parent_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.missing_parent_revisions(read_recent_changes(spark, base_dir), read_revert_events(spark, base_dir))


# ------------------------------------------------------------- stored history


def countable_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _countable(spark, base_dir)


def previous_revert(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.previous_revert(_countable(spark, base_dir))


def session_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.session_ids(_countable(spark, base_dir))


def consolidate_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.order_consolidated(history.consolidate_reverts(_countable(spark, base_dir)))


def rolling_revert_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.rolling_revert_count(_countable(spark, base_dir))


def three_revert_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.order_three_revert(history.three_revert_cases(_countable(spark, base_dir)))


def three_revert_cases_consolidated(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.order_three_revert(history.three_revert_cases_consolidated(_countable(spark, base_dir)))


def current_three_revert_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_three_revert_cases(_countable(spark, base_dir))


def revert_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.revert_pairs(_countable(spark, base_dir))


def pair_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.pair_stats(_countable(spark, base_dir))


def mutual_revert_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.order_mutual(mutual.mutual_revert_cases(_countable(spark, base_dir)))


def mutual_revert_cases_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.order_mutual(mutual.mutual_revert_cases_per_user(_countable(spark, base_dir)))


def mutual_pairs_across_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.mutual_pairs_across_articles(mutual.mutual_revert_cases(_countable(spark, base_dir)))


def edit_war_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.edit_war_clusters(mutual.mutual_revert_cases(_countable(spark, base_dir)))


def top_reverted_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.top_reverted_articles(_countable(spark, base_dir))


def top_reverters(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.top_reverters(_countable(spark, base_dir))


def consolidated_burst_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.consolidated_burst_histogram(history.consolidate_reverts(_countable(spark, base_dir)))


def revert_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.revert_gap_histogram(history.previous_revert(_countable(spark, base_dir)))


def history_duplicate_revids(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.history_duplicate_revids(read_revert_events(spark, base_dir))


def format_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.format_timestamps(read_revert_events(spark, base_dir))


def article_conflict_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _countable(spark, base_dir)
    return stats.article_conflict_summary(c, history.three_revert_cases(c), mutual.mutual_revert_cases(c))


def user_conflict_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _countable(spark, base_dir)
    return stats.user_conflict_summary(c, history.three_revert_cases(c), mutual.mutual_revert_cases(c))


def approx_distinct_reverters(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_reverters(_countable(spark, base_dir))


def approx_revert_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_revert_gap_quantiles(history.previous_revert(_countable(spark, base_dir)))


# ------------------------------------------------------------- report


def three_revert_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.three_revert_entries(history.three_revert_cases(_countable(spark, base_dir)))


def mutual_revert_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.mutual_revert_entries(mutual.mutual_revert_cases(_countable(spark, base_dir)))


def report_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.report_sections(three_revert_entries(spark, base_dir), mutual_revert_entries(spark, base_dir))


def full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.full_report(report_sections(spark, base_dir))


def report_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    fragments = report.report_fragments(three_revert_entries(spark, base_dir), mutual_revert_entries(spark, base_dir))
    return fragments.orderBy(*report.FRAGMENT_ORDER)


# ------------------------------------------------------------- poll responses


def scan_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan(read_rc_responses(spark, base_dir))


def validate_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return _validate(read_rc_responses(spark, base_dir))


def response_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.response_status_daily(_validate(read_rc_responses(spark, base_dir), keep_columns=("requested_at",)))


def poll_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.poll_gaps(_scan(read_rc_responses(spark, base_dir), keep_columns=("requested_at",)))


def poll_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.poll_overlap(_scan(read_rc_responses(spark, base_dir), keep_columns=("requested_at",), keep_empty=True))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch.run_summary(read_rc_responses(spark, base_dir), read_revert_events(spark, base_dir))


def recompute_touched_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.recompute_touched_cases(read_revert_events(spark, base_dir), feed.extract_reverts(read_recent_changes(spark, base_dir)))



def case_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.case_evidence(_countable(spark, base_dir))


def revert_pair_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.revert_pair_fanout(_countable(spark, base_dir))


def team_revert_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.team_revert_cases(read_recent_changes(spark, base_dir))


def article_controversy(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.article_controversy(read_recent_changes(spark, base_dir))
