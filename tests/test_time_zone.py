"""Results do not depend on the session time zone."""

import pytest

from revertscope.plans import jobs
from tests.helpers import bag

QUERIES = [
    "revert_spike_alerts",
    "top_reverted_articles",
    "article_revert_daily",
    "late_arrivals_daily",
    "current_three_revert_cases",
    "three_revert_cases",
    "full_report",
    "poll_gaps",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_zone(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    results = []
    for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(bag(getattr(jobs, name)(spark, base)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
