"""The standing reports against their SQL statements and a hand-made case."""

from __future__ import annotations

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.plans import check_sql
from tests.oracle import assert_same_rows

REPORTS = [
    "equipment_shortfall",
    "course_profit",
    "instructor_schedule",
    "class_order_summary",
    "top_certified_learners",
]


@pytest.mark.parametrize("job", REPORTS)
def test_report_matches_sql(spark, sf01, job):
    df = getattr(jobs, job)(spark, sf01)
    assert_same_rows(df, sf01, check_sql(job))


def test_instructor_schedule_sorted(spark, sf01):
    names = [r.course_name for r in jobs.instructor_schedule(spark, sf01).collect()]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
