import random
from collections import Counter

from helpers import T0, bag, history_frame

import numpy as np
import pyarrow as pa

from revertscope.operators import history, mutual, pairing
from revertscope.operators.pairing import pair_counts

HOUR_US = 3_600_000_000


def _crowd(spark, rows=400):
    """Reverts made up for the test: one crowded article, some small ones, repeats and a hidden editor."""
    rng = random.Random(5)
    data = [
        (rng.choice(["Crowded"] * 4 + ["b", "c"]), rng.choice(["Zed", "alice", "bob", "é", "Cy", None]), rng.randrange(0, 20) * 3600 * 6, rng.randrange(1, 300))
        for _ in range(rows)
    ]
    return history.countable_reverts(history_frame(spark, data + data[:20]))


def _pairs_by_editors(countable):
    pairs, last = Counter(), {}
    for r in mutual.revert_pairs(countable).collect():
        key = r.article, r.user_a, r.user_b
        pairs[key] += 1
        last[key] = max(last.get(key, T0), r.ts_a, r.ts_b)
    return Counter((*key, n, last[key]) for key, n in pairs.items())


def test_editors_of_a_crowded_article_meet_in_exactly_one_block(spark):
    countable = _crowd(spark)
    reverts = countable.selectExpr("*", "1L as one")
    expected = _pairs_by_editors(countable)
    for per_part in (40, 10_000):
        assert bag(pair_counts(reverts, 24 * HOUR_US, ["one"], per_part=per_part)) == expected != Counter()


def test_pairs_are_not_shuffled_to_be_counted(spark, capsys):
    for found in (mutual.pair_stats, mutual.mutual_revert_cases_per_user, mutual.mutual_evidence):
        found(_crowd(spark, 10)).explain()
        above = capsys.readouterr().out.split("FlatMapGroupsInArrow")[0]
        assert "Exchange" not in above and "Join" not in above


def test_copies_grow_slower_than_the_square_of_an_article(spark):
    reverts = spark.range(2_500).selectExpr("'Crowded' as article", "concat('u', id) as user")
    assert pairing._in_blocks(reverts, 25).count() == 2_500 * 10


def test_pairs_formed_in_small_steps_are_complete(monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice("AB"), rng.choice("vwxyz" + "w" * 20), rng.randrange(100)) for _ in range(200)]
    table = pa.table({"article": [r[0] for r in rows], "user": [r[1] for r in rows], "_us": [r[2] for r in rows]})
    table = table.append_column("_name", pa.array(pairing._codes(table["user"])))
    expected = Counter(
        frozenset((i, j)) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and a[0] == b[0] and a[1] != b[1] and abs(a[2] - b[2]) <= 9
    )
    for at_a_time, gaps in ((5, 8), (5, 0), (10_000, 8)):
        monkeypatch.setattr(pairing, "PAIRS_AT_A_TIME", at_a_time)
        monkeypatch.setattr(pairing, "GAPS_PER_PAIR", gaps)
        for halves in (False, True):
            first = np.array([r[1] < "x" or not halves for r in rows])
            block = table.append_column("_first", pa.array(first)).append_column("_second", pa.array(~first if halves else first))
            found, complete = Counter(), set()
            for x, y, case, cases in pairing._pairs(block, 9):
                found.update(frozenset(p) for p in zip(x.tolist(), y.tolist()))
                editors = {(rows[i][0], rows[i][1], rows[j][1]) for i, j in zip(x, y)}
                assert len(np.unique(case)) == len(editors) and (case < cases).all() and not editors & complete
                complete |= editors
            met = {p for p in expected if not halves or len({bool(first[i]) for i in p}) == 2}
            assert found == Counter(met)
