"""Contested articles and newly flagged vandalism against plain Python, on made-up edits."""

import datetime as dt
import random
from collections import Counter, defaultdict

from revertscope import schemas
from revertscope.operators import history, mutual
from revertscope.operators.targets import article_controversy
from tests.helpers import bag


def edit(rcid, title, user, old, comment, ns=0):
    return dict(
        rcid=rcid, type="edit", ns=ns, title=title, pageid=1, revid=1000 + rcid, old_revid=old, user=user, timestamp="2024-01-01T00:00:00Z",
        comment=comment, tags=None, bot=None, minor=None, anon=None, received_at=dt.datetime(2024, 2, 1),
    )


def test_controversy_of_random_articles(spark):
    rng = random.Random(3)
    edits = []
    for i in range(400):
        title, user = rng.choice("PQRS"), rng.choice(["a", "b", "c", "Zed", None])
        earlier = [e for e in edits if e["title"] == title]
        old = rng.choice(earlier)["revid"] if earlier and rng.random() < 0.5 else 0
        edits.append(edit(i, title, user, old, rng.choice(["rv", "rv", "rvv"]) if old else "text"))
    edits += [edit(900, "One feud", "a", 0, ""), edit(901, "One feud", "b", 1900, "rv"), edit(902, "One feud", "a", 1901, "rv")]
    edits += [edit(903, "P", "a", 0, "", ns=1)]
    by_revid = {e["revid"]: e for e in edits}
    done = defaultdict(set)
    for e in edits:
        if e["old_revid"] and e["comment"] == "rv" and e["user"] and (other := by_revid[e["old_revid"]]["user"]):
            done[e["title"]].add((e["user"], other))
    own = Counter((e["title"], e["user"]) for e in edits if e["ns"] == 0)
    want = Counter()
    for title, directed in done.items():
        pairs = [(x, y) for x, y in directed if x < y and (y, x) in directed]
        weights = [min(own[title, x], own[title, y]) for x, y in pairs]
        if pairs:
            editors = len({u for pair in pairs for u in pair})
            want[title, editors, len(pairs), editors * (sum(weights) - max(weights))] += 1
    columns = [tuple(e[c] for c in schemas.CHANGE_COLUMNS) for e in edits + edits[:50]]
    assert bag(article_controversy(spark.createDataFrame(columns, schemas.RECENT_CHANGES))) == want
    assert want["One feud", 2, 1, 0] == 1 and any(score for *_, score in want)


def cases(rows):
    countable = history.countable_reverts(rows)
    found = {("three_revert", r.article, r.user, None): r.revert_count for r in history.three_revert_cases(countable).collect()}
    return found | {("mutual", r.article, r.user_a, r.user_b): r.reverts_user_a for r in mutual.mutual_revert_cases(countable).collect()}
