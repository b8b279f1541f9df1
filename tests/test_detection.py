"""Edge cases of the burst, three-revert and mutual-revert detectors.

Each case is one article; ``("A", 300)`` is a revert by A 300 seconds after
2024-01-01 00:00:00, and None is a hidden user.
"""

import pytest

from revertscope.operators import history, mutual
from tests.helpers import at, history_frame

CASES = {
    "gap": [("A", 0), ("A", 300), ("A", 601)],
    "chain": [("A", 0), ("A", 240), ("A", 480), ("A", 720)],
    "ties": [("A", 0), ("A", 0), ("A", 0)],
    "edge_in": [("A", 0), ("A", 43200), ("A", 86400)],
    "edge_out": [("A", 0), ("A", 43200), ("A", 86401)],
    "stale": [("A", 0), ("A", 3600), ("A", 7200), ("A", 864000)],
    "hidden": [(None, 0), (None, 3600), (None, 7200), ("B", 10800)],
    "single": [("A", 0), ("B", 3600)],
    "war": [("A", 0), ("B", 3600), ("A", 7200), ("B", 10800)],
    "lopsided": [("A", 0), ("B", 3600), ("B", 7200)],
    "band": [("A", 0), ("B", 86400), ("B", 86401)],
    "apart": [("A", 0), ("B", 86400), ("A", 864000), ("B", 867600)],
    "order": [("alice", 0), ("Zed", 3600), ("alice", 7200)],
    "trio": [("A", 0), ("B", 3600), ("C", 7200), ("A", 10800)],
}

# Expected results per case: consolidated action count, three-revert cases
# (user, count, last second), consolidated three-revert cases, mutual cases
# (user_a, user_b, count_a, count_b, last second) and per-user mutual cases.
EXPECTED = {
    "gap": (2, [("A", 3, 601)], [], [], []),
    "chain": (1, [("A", 4, 720)], [], [], []),
    "ties": (1, [("A", 3, 0)], [], [], []),
    "edge_in": (3, [("A", 3, 86400)], [("A", 3, 86400)], [], []),
    "edge_out": (3, [], [], [], []),
    "stale": (4, [("A", 3, 864000)], [("A", 3, 864000)], [], []),
    "hidden": (4, [(None, 3, 7200)], [(None, 3, 7200)], [], []),
    "single": (2, [], [], [], []),
    "war": (4, [], [], [("A", "B", 4, 4, 10800)], [("A", "B", 2, 2, 10800)]),
    "lopsided": (3, [], [], [("A", "B", 2, 2, 7200)], []),
    "band": (2, [], [], [], []),
    "apart": (4, [], [], [("A", "B", 2, 2, 867600)], [("A", "B", 2, 2, 867600)]),
    "order": (3, [], [], [("Zed", "alice", 2, 2, 7200)], []),
    "trio": (4, [], [], [("A", "B", 2, 2, 10800), ("A", "C", 2, 2, 10800)], []),
}


def _countable(spark, case):
    rows = [(case, user, sec, 100 + i) for i, (user, sec) in enumerate(CASES[case])]
    return history.countable_reverts(history_frame(spark, rows))


@pytest.mark.parametrize("case", sorted(CASES))
def test_detectors(spark, case):
    n_actions, three, v1, wars, v2 = EXPECTED[case]
    c = _countable(spark, case)
    assert history.consolidate_reverts(c).count() == n_actions
    got3 = {(r.user, r.revert_count, r.last_revert_time) for r in history.three_revert_cases(c).collect()}
    assert got3 == {(u, n, at(s)) for u, n, s in three}
    gotv1 = {
        (r.user, r.revert_count, r.last_revert_time) for r in history.three_revert_cases_consolidated(c).collect()
    }
    assert gotv1 == {(u, n, at(s)) for u, n, s in v1}
    cols = ("user_a", "user_b", "reverts_user_a", "reverts_user_b", "last_interaction")
    got4 = {tuple(r[k] for k in cols) for r in mutual.mutual_revert_cases(c).collect()}
    assert got4 == {(a, b, x, y, at(s)) for a, b, x, y, s in wars}
    gotv2 = {tuple(r[k] for k in cols) for r in mutual.mutual_revert_cases_per_user(c).collect()}
    assert gotv2 == {(a, b, x, y, at(s)) for a, b, x, y, s in v2}


def test_burst_sizes_sum_to_countable_rows(spark):
    rows = []
    for case, events in CASES.items():
        rows += [(case, u, s, 1000 + len(rows) + i) for i, (u, s) in enumerate(events)]
    c = history.countable_reverts(history_frame(spark, rows))
    total = sum(r.raw_revert_count for r in history.consolidate_reverts(c).collect())
    assert total == c.count()


def test_session_ids_number_bursts(spark):
    c = _countable(spark, "gap")
    got = [(r.new_group, r.group_id) for r in history.session_ids(c).orderBy("timestamp").collect()]
    assert got == [(1, 1), (0, 1), (1, 2)]


def test_empty_history(spark):
    c = history.countable_reverts(history_frame(spark, []))
    assert history.three_revert_cases(c).count() == 0
    assert mutual.mutual_revert_cases(c).count() == 0
    assert history.consolidate_reverts(c).count() == 0


@pytest.mark.parametrize("flag", [True, None])
def test_vandalism_or_unknown_flag_is_not_counted(spark, flag):
    rows = [("edge_in", "A", 0, 1), ("edge_in", "A", 43200, 2, flag), ("edge_in", "A", 86400, 3)]
    c = history.countable_reverts(history_frame(spark, rows))
    assert c.count() == 2
    assert history.three_revert_cases(c).count() == 0


def test_rolling_count_includes_both_ends_and_ties(spark):
    rows = [("p", "A", 0, 1), ("p", "A", 0, 2), ("p", "A", 86400, 3), ("p", "A", 86401, 4)]
    c = history.countable_reverts(history_frame(spark, rows))
    got = sorted((r.revid, r.revert_count_24h) for r in history.rolling_revert_count(c).collect())
    assert got == [(1, 2), (2, 2), (3, 3), (4, 2)]


def test_previous_revert_crosses_day_buckets(spark):
    # Reverts weeks apart land in different day buckets; the previous one must
    # still be found, and ties share their time.
    rows = [("p", "A", 0, 1), ("p", "A", 20 * 86400, 2), ("p", "A", 20 * 86400, 3), ("p", "B", 5, 4)]
    c = history.countable_reverts(history_frame(spark, rows))
    got = {r.revid: r.prev_timestamp for r in history.previous_revert(c).collect()}
    assert got == {1: None, 2: at(0), 3: at(20 * 86400), 4: None}


def test_bucketed_pairs_equal_plain_join(spark):
    import random

    rnd = random.Random(7)
    rows = [("p", rnd.choice("ABCD"), rnd.randrange(0, 10 * 86400), i + 1) for i in range(300)]
    c = history.countable_reverts(history_frame(spark, rows)).cache()
    got = sorted(tuple(r) for r in mutual.revert_pairs(c).select("user_a", "user_b", "revid_a", "revid_b").collect())
    plain = []
    for a in rows:
        for b in rows:
            if a[1] < b[1] and abs(a[2] - b[2]) <= 86400:
                plain.append((a[1], b[1], a[3], b[3]))
    assert got == sorted(plain)


@pytest.mark.parametrize("seed", [11, 12])
def test_pair_counts_equal_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    day = 86400
    base = [rnd.randrange(0, 6 * day) for _ in range(40)]
    # Times on exact window edges, repeats and a hot burst.
    secs = base + [b + day for b in base[:10]] + [b - day for b in base[10:15]] + [3 * day + i for i in range(30)]
    rows = []
    for i, sec in enumerate(secs):
        rows.append(("p" if i % 5 else "q", rnd.choice(["A", "B", "C", "Zed", "alice"]), sec, i + 1))
    rows += rows[:20]
    c = history.countable_reverts(history_frame(spark, [r for r in rows if r[2] >= 0])).cache()
    kept = [r for r in rows if r[2] >= 0]
    pairs, last, ra, rb = {}, {}, {}, {}
    for a in kept:
        for b in kept:
            if a[0] == b[0] and a[1] < b[1] and abs(a[2] - b[2]) <= day:
                k = (a[0], a[1], b[1])
                pairs[k] = pairs.get(k, 0) + 1
                last[k] = max(last.get(k, -1), a[2], b[2])
                ra.setdefault(k, set()).add(a[3])
                rb.setdefault(k, set()).add(b[3])
    got = {(r.article, r.user_a, r.user_b): (r.reverts_user_a, r.reverts_user_b, r.last_interaction)
           for r in mutual.pair_stats(c).collect()}
    assert got == {k: (n, n, at(last[k])) for k, n in pairs.items()}
    # A narrow window moves most partners out of range and across buckets.
    narrow_pairs = {}
    for a in kept:
        for b in kept:
            if a[0] == b[0] and a[1] < b[1] and abs(a[2] - b[2]) <= 3600:
                narrow_pairs[(a[0], a[1], b[1])] = narrow_pairs.get((a[0], a[1], b[1]), 0) + 1
    narrow = {(r.article, r.user_a, r.user_b): r.reverts_user_a for r in mutual.pair_stats(c, window_hours=1).collect()}
    assert narrow == narrow_pairs
    got_v2 = {(r.article, r.user_a, r.user_b): (r.reverts_user_a, r.reverts_user_b)
              for r in mutual.mutual_revert_cases_per_user(c).collect()}
    assert got_v2 == {k: (len(ra[k]), len(rb[k])) for k in pairs if len(ra[k]) >= 2 and len(rb[k]) >= 2}
