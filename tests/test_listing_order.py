"""The order in which actions and cases are listed: by time, then by article and editors."""

import datetime as dt

import pytest

from revertscope.operators import history, mutual

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


@pytest.mark.parametrize(
    ("order", "columns", "listed"),
    [
        (history.order_consolidated, "timestamp timestamp, article string, user string",
         [(EARLY, "B", "x"), (LATE, "A", "y"), (LATE, "A", "z"), (LATE, "B", "x")]),
        (history.order_three_revert, "last_revert_time timestamp, article string, user string",
         [(LATE, "A", "y"), (LATE, "A", "z"), (LATE, "B", "x"), (EARLY, "A", "x")]),
        (mutual.order_mutual, "last_interaction timestamp, article string, user_a string, user_b string",
         [(LATE, "A", "x", "y"), (LATE, "A", "x", "z"), (LATE, "A", "y", "z"), (LATE, "B", "a", "b"), (EARLY, "A", "a", "b")]),
    ],
)
def test_listing_order(spark, order, columns, listed):
    mixed = listed[1::2] + listed[::2]
    assert [tuple(r) for r in order(spark.createDataFrame(mixed, columns)).collect()] == listed
