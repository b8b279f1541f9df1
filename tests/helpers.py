import datetime as dt
from collections import Counter

from revertscope import schemas

T0 = dt.datetime(2024, 1, 1)


def bag(df):
    """Rows of a DataFrame as a multiset of hashable tuples."""
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def history_frame(spark, rows):
    """Revert-history rows from (article, user, seconds after 2024-01-01, revid[, is_vandalism])."""
    data = []
    for r in rows:
        article, user, sec, revid = r[:4]
        vandal = r[4] if len(r) > 4 else False
        data.append((article, user, revid, revid - 1 if revid else None, T0 + dt.timedelta(seconds=sec), vandal, "rv"))
    return spark.createDataFrame(data, schemas.REVERT_EVENTS)


def at(sec):
    return T0 + dt.timedelta(seconds=sec)
