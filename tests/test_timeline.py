"""The bucketed per-key windows equal plain per-key computations.

Random keys (NULLs included), ties and gaps; buckets far smaller than the
gaps so that nearly every previous row lies in an earlier bucket.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from revertscope.operators.timeline import rolling_count, sequence_in_key

T0 = dt.datetime(2024, 1, 1)


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", None])
        user = rnd.choice(["x", "y", None])
        sec = rnd.choice([0, 0, 30, 299, 300, 301, 3600]) + rnd.randrange(0, 3 * 86400)
        rows.append((key, user, T0 + dt.timedelta(seconds=sec), rnd.choice([i, None])))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, u string, ts timestamp_ntz, rid bigint")


def _ordered(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2], r[3] is None, r[3] if r[3] is not None else 0))
    return groups


@pytest.mark.parametrize("seed,bucket_seconds", [(1, 600), (2, 3600), (3, 86400), (4, 7)])
def test_sequence_matches_plain_python(spark, seed, bucket_seconds):
    rows = _rows(seed)
    gap = 300
    expected = {}
    for g in _ordered(rows).values():
        group_id, prev = 0, None
        for r in g:
            new = 1 if prev is None or (r[2] - prev).total_seconds() > gap else 0
            group_id += new
            expected.setdefault((r[0], r[1], r[2], r[3]), set()).add((prev, new, group_id))
            prev = r[2]
    out = sequence_in_key(
        _df(spark, rows), ["k", "u"], "ts", ["rid"], gap_micros=gap * 1_000_000, bucket_micros=bucket_seconds * 1_000_000
    ).collect()
    got = {}
    for r in out:
        got.setdefault((r.k, r.u, r.ts, r.rid), set()).add((r.prev_ts, r.new_group, r.group_id))
    # Rows equal in key, time and tie-break are interchangeable; compare per row identity.
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in expected.items()}
    assert got == expected


@pytest.mark.parametrize("seed,window_seconds", [(5, 3600), (6, 86400), (7, 60)])
def test_rolling_count_matches_brute_force(spark, seed, window_seconds):
    rows = _rows(seed, 300)
    expected = []
    for r in rows:
        n = sum(1 for o in rows if o[0] == r[0] and o[1] == r[1] and r[2] - dt.timedelta(seconds=window_seconds) <= o[2] <= r[2])
        expected.append((r[0], r[1], r[2], r[3], n))
    out = rolling_count(_df(spark, rows), ["k", "u"], "ts", window_seconds * 1_000_000, name="n").collect()
    assert sorted(map(repr, (tuple(r) for r in out))) == sorted(map(repr, expected))
