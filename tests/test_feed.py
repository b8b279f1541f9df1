"""Classification, timestamp parsing, bot and namespace filters."""

import datetime as dt

import pytest

from revertscope import schemas
from revertscope.functions.names import normal_form
from revertscope.operators import feed

CLASSIFY = [
    ("copyedit", [], False, False),
    (None, None, False, False),
    ("", ["MW-Undo"], True, False),
    ("", ["undo"], False, False),
    ("rollback", [], False, False),
    ("expand", ["mw-reverted"], True, False),
    ("Undid revision 7", [], True, False),
    ("add survey data", [], True, False),
    ("rvv", [], True, True),
    ("remove spam", [], False, False),
    ("remove spam", ["mw-undo"], True, True),
    (None, ["mw-rollback"], True, False),
    ("Reverted, not vandalism", [], True, True),
    ("undocumented change", [None, "visualeditor"], True, False),
    ("RESTORED lead", None, True, False),
]


def _changes(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(
            rcid=i + 1, type="edit", ns=0, title="P", pageid=1, revid=i + 10, old_revid=i + 9, user="U",
            timestamp="2024-01-01T00:00:00Z", comment=None, tags=None, bot=None, minor=None, anon=None,
            received_at=dt.datetime(2024, 1, 1, 0, 1),
        )
        base.update(r)
        full.append(tuple(base[c] for c in schemas.CHANGE_COLUMNS))
    return spark.createDataFrame(full, schemas.RECENT_CHANGES)


def test_classification_table(spark):
    df = _changes(spark, [dict(comment=c, tags=t) for c, t, _, _ in CLASSIFY])
    got = {r.rcid: (r.is_revert, r.is_vandalism_revert) for r in feed.classify_changes(df).collect()}
    assert got == {i + 1: (rv, v) for i, (_, _, rv, v) in enumerate(CLASSIFY)}


def test_signal_breakdown_first_matching_tag(spark):
    df = _changes(spark, [dict(tags=["visualeditor", "MW-Rollback", "mw-undo"], comment="spam cleanup")])
    r = feed.revert_signal_breakdown(df).first()
    assert (r.by_tag, r.by_summary, r.vandal_words, r.matched_tag) == (True, False, True, "MW-Rollback")


def test_unicode_lowercase_matching(spark):
    # Non-ASCII upper case lowers as in Unicode: "RÉVERT" does not contain "revert".
    df = _changes(spark, [dict(comment="RÉVERT"), dict(comment="REVERTÖ"), dict(comment="İstanbul rv")])
    got = {r.rcid: r.is_revert for r in feed.classify_changes(df).collect()}
    assert got == {1: False, 2: True, 3: True}


TIMESTAMPS = [
    ("2024-01-07T10:11:12Z", dt.datetime(2024, 1, 7, 10, 11, 12)),
    ("2024-02-29T23:59:59Z", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-02-30T10:00:00Z", None),
    ("2024-03-05T25:61:00Z", None),
    ("2024-01-01T00:00:60Z", None),
    (" 2024-01-07T10:11:12Z", None),
    ("2024-01-07 10:11:12", None),
    ("2024-01-07T10:11:12", None),
    ("1705000000", None),
    ("Tue, 09 Jan 2024 10:00:00 GMT", None),
    ("", None),
    (None, None),
]


def test_parse_timestamps(spark):
    df = _changes(spark, [dict(timestamp=t) for t, _ in TIMESTAMPS])
    got = {r.rcid: (r.ts, r.usable) for r in feed.parse_timestamps(df).collect()}
    assert got == {i + 1: (e, e is not None) for i, (_, e) in enumerate(TIMESTAMPS)}


@pytest.mark.parametrize(
    "bot,kept", [(None, True), ("false", True), ("", False), ("true", False), ("FALSE", False), (" false", False)]
)
def test_filter_bots(spark, bot, kept):
    assert feed.filter_bots(_changes(spark, [dict(bot=bot)])).count() == (1 if kept else 0)


def test_filter_namespace_zero_is_a_value(spark):
    df = _changes(spark, [dict(ns=0), dict(ns=1), dict(ns=0)])
    assert feed.filter_namespace(df).count() == 2
    assert feed.filter_namespace(df, 1).count() == 1
    assert feed.filter_namespace(df, None).count() == 3


def test_extract_keeps_copies_and_drops_unusable_times(spark):
    rows = [
        dict(rcid=1, comment="rv"),
        dict(rcid=1, comment="rv", received_at=dt.datetime(2024, 1, 2)),
        dict(rcid=2, comment="rv", timestamp="2024-02-30T00:00:00Z"),
        dict(rcid=3, comment="rv", bot=""),
        dict(rcid=4, comment="rv", ns=2),
        dict(rcid=5, comment="copyedit"),
    ]
    df = _changes(spark, rows)
    assert feed.extract_reverts(df).count() == 2
    assert feed.rejected_reverts(df).count() == 1


def test_dedupe_takes_first_landing_and_counts_copies(spark):
    rows = [
        dict(rcid=1, comment="late", received_at=dt.datetime(2024, 1, 3)),
        dict(rcid=1, comment="early", received_at=dt.datetime(2024, 1, 2)),
        dict(rcid=2),
    ]
    got = {r.rcid: (r.comment, r.copies) for r in feed.dedupe_changes(_changes(spark, rows)).collect()}
    assert got == {1: ("early", 2), 2: (None, 1)}


def test_quarantine_reasons_in_order(spark):
    rows = [
        dict(timestamp="bad", revid=0),
        dict(type="new", revid=0),
        dict(type="log", revid=0),
        dict(title=" \u3000 "),
        dict(),
    ]
    good, rejects = feed.quarantine_bad_changes(_changes(spark, rows))
    assert {r.rcid: r.reason for r in rejects.collect()} == {1: "bad_timestamp", 2: "missing_revid", 4: "missing_title"}
    assert sorted(r.rcid for r in good.collect()) == [3, 5]


def test_normal_form_trims_ideographic_and_no_break_spaces(spark):
    names = spark.createDataFrame([("\u3000東京_Tower\u00a0",), (" 東京 tower\n",)], "name string")
    assert {r[0] for r in names.select(normal_form(names["name"])).collect()} == {"東京 tower"}


def test_latest_changes_ranks_newest_first(spark):
    rows = [
        dict(rcid=1, timestamp="2024-01-01T00:00:01Z", revid=5),
        dict(rcid=2, timestamp="2024-01-01T00:00:02Z", revid=6),
        dict(rcid=3, timestamp="2024-01-01T00:00:02Z", revid=7),
        dict(rcid=3, timestamp="2024-01-01T00:00:02Z", revid=7, received_at=dt.datetime(2024, 1, 5)),
        dict(rcid=4, timestamp="2024-01-01T00:00:09Z", bot=""),
    ]
    got = [(r.rank, r.rcid) for r in feed.latest_changes(_changes(spark, rows), n=2).collect()]
    assert got == [(1, 3), (2, 2)]
