"""Evidence, fan-out, teams and incremental cases against plain Python over small random histories."""

import datetime as dt
import random
from collections import Counter

import pytest

from revertscope import schemas
from revertscope.operators import history, mutual
from revertscope.operators.targets import team_revert_cases
from tests.helpers import bag, history_frame

HOUR, DAY = 3600, 86_400


def random_rows(seed, n=120):
    """Reverts in whole hours over eight days, with ties, repeats, vandalism reverts and missing names."""
    rng = random.Random(seed)
    rows = [
        (rng.choice(["P", "Q", None]), rng.choice(["a", "b", "Zed", None]), rng.randrange(8 * 24) * HOUR, 100 + i, rng.random() < 0.1) for i in range(n)
    ]
    return rows + rng.sample(rows, 10)


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return random_rows(request.param)


def _near_pairs(rows):
    known = [r for r in rows if r[0] and r[1] and not r[4]]
    return [(x, y) for i, x in enumerate(known) for y in known[i + 1 :] if x[0] == y[0] and x[1] != y[1] and abs(x[2] - y[2]) <= DAY]


def test_fanout_counts_the_pairs(spark, rows):
    countable = history.countable_reverts(history_frame(spark, rows))
    day = lambda sec: (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec)).date()
    reverts = Counter((r[0], day(r[2])) for r in rows if r[0] and r[1] and not r[4])
    pairs = Counter((x[0], day(max(x[2], y[2]))) for x, y in _near_pairs(rows))
    assert bag(mutual.revert_pair_fanout(countable)) == Counter((a, d, n, pairs[a, d]) for (a, d), n in reverts.items())


def test_teams_that_stay_below_the_limit(spark):
    rng = random.Random(5)
    edits, reverts = [], []
    for i in range(150):
        article, victim, reverter = rng.choice("PQ"), rng.choice("xy"), rng.choice(["a", "b", "c", "Zed", "x"])
        at = rng.randrange(6 * 24) * HOUR
        stamp = lambda sec: (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")
        comment = rng.choice(["rv", "rv", "rv", "rvv vandalism"])
        base = dict(type="edit", ns=0, title=article, pageid=1, old_revid=0, tags=None, bot=None, minor=None, anon=None, received_at=dt.datetime(2024, 2, 1))
        edits.append(base | dict(rcid=2 * i, revid=1000 + 2 * i, user=victim, timestamp=stamp(0), comment="text"))
        edits.append(base | dict(rcid=2 * i + 1, revid=1001 + 2 * i, old_revid=1000 + 2 * i, user=reverter, timestamp=stamp(at), comment=comment))
        if comment == "rv" and reverter != victim:
            reverts.append((article, victim, reverter, at))
    want = {}
    for article, victim, _, t in reverts:
        group = [r for r in reverts if r[:2] == (article, victim) and t - DAY <= r[3] <= t]
        if len(group) >= 3 and max(Counter(r[2] for r in group).values()) < 3:
            size, team, last = want.get((article, victim), (0, set(), 0))
            want[article, victim] = max(size, len(group)), team | {r[2] for r in group}, max(last, t)
    changes = spark.createDataFrame([tuple(e[c] for c in schemas.CHANGE_COLUMNS) for e in edits], schemas.RECENT_CHANGES)
    got = {(r.article, r.reverted_user): (r.reverts, r.reverters, r.last_time) for r in team_revert_cases(changes).collect()}
    assert got == {k: (n, sorted(team), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t)) for k, (n, team, t) in want.items()}
    assert got
