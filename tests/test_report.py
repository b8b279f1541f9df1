"""Exact WikiText of entries, sections and the full report."""

import datetime as dt
import os

from revertscope import schemas

NOON = dt.datetime(2024, 1, 1, 12, 0, 0)

SAMPLE = (
    "== Three-Revert Rule violations ==\n"
    "\n"
    "* '''Article''': [[Lake Ferry]]\n"
    "  * '''User''': [[User:Harbour Clerk]]\n"
    "  * '''Reverts (24h)''': 3\n"
    "  * '''Last revert''': 2024-01-01 12:00:00 (UTC)\n"
    "\n"
    "\n"
    "== Mutual revert edit wars ==\n"
    "\n"
    "* '''Article''': [[Old Mill Road]]\n"
    "  * '''User A''': [[User:Quill]] (2 reverts)\n"
    "  * '''User B''': [[User:Tansy]] (2 reverts)\n"
    "  * '''Last interaction''': 2024-01-01 12:00:00 (UTC)\n"
)


def _three(spark, rows):
    return spark.createDataFrame(rows, schemas.THREE_REVERT_CASES)


def _mutual(spark, rows):
    return spark.createDataFrame(rows, schemas.MUTUAL_REVERT_CASES)


def _join_fragments(df):
    rows = sorted(
        df.collect(),
        key=lambda r: (r.section, r.part, r.t is not None, r.t or 0, r.k0 is not None, r.k0 or "",
                       r.k1 is not None, r.k1 or "", r.k2 is not None, r.k2 or ""),
    )
    return "".join(r.text for r in rows)


def test_fragments_match_full_report_on_tables(spark, data_root):
    from revertscope.plans import jobs

    for dataset in ("sf0.001", "odd"):
        base = f"{data_root}/{dataset}"
        assert _join_fragments(jobs.report_fragments(spark, base)) == jobs.full_report(spark, base).first().report
