"""Analytics jobs against their SQL statements, brute force and tolerances."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.plans import check_sql
from tests.oracle import duckdb_rows

SQL_JOBS = [
    "duration_values",
    "salary_rates",
    "instructor_payroll_monthly",
    "skill_coverage_gaps",
    "lessons_outside_skills",
    "studio_lease_expiry",
    "stock_value_by_studio",
    "equipment_order_backlog",
    "studio_utilisation",
    "course_type_popularity",
    "monthly_enrolment_rollup",
    "namesake_learners",
    "certificates_without_enrolment",
    "course_type_affinity",
    "ingredient_spend_by_product",
    "top_products_per_class",
    "course_lesson_gaps",
    "instructor_double_booking",
    "studio_lesson_clashes",
]


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_duration_examples(spark):
    from pyspark.sql import functions as F

    from kitchen_ledger.functions.durations import epoch_seconds, with_duration

    texts = ["90 minutes", "2 weeks", "3 mons", "12 mons", "13 mons", " 1  HOURS ", "полтора часа"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = with_duration(df, "t", "d").select("t", epoch_seconds(F.col("d")).alias("e")).collect()
    got = {r.t: r.e for r in rows}
    assert [got[t] for t in texts] == [5400, 1209600, 7776000, 31557600, 34149600, 3600, None]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_identity_clusters_equal_union_find(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    cols, rows = duckdb_rows(folder, "select client_id, phone_number, email from learners")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, phone, email in rows:
        find(cid)
        keys = []
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) >= 10:
            keys.append("p" + digits[-10:])
        e = (email or "").strip().lower()
        if "@" in e:
            keys.append("e" + e)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    groups = defaultdict(list)
    for cid, _, _ in rows:
        groups[find(cid)].append(cid)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {
        r.client_id: (r.cluster_id, r.size)
        for r in jobs.learner_identity_clusters(spark, folder).collect()
    }
    assert got == want


def test_distinct_learner_estimates_within_tolerance(spark, sf01):
    _, exact = duckdb_rows(
        sf01,
        "select c.type_id, count(distinct e.client_id) from enrolments e "
        "join courses c on c.course_id = e.course_id group by 1",
    )
    est = {r.type_id: r.learners_estimate for r in jobs.approx_distinct_learners_by_type(spark, sf01).collect()}
    assert set(est) == {t for t, _ in exact}
    errors = [abs(est[t] - n) / n for t, n in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_within_rank_tolerance(spark, sf01):
    _, rows = duckdb_rows(sf01, "select duration_text, epoch_seconds from (" + check_sql("duration_values") + ")")
    secs = {t: s for t, s in rows}
    _, lessons = duckdb_rows(sf01, "select class_type, class_duration from lessons")
    by_type = defaultdict(list)
    for ct, d in lessons:
        if secs.get(d) is not None:
            by_type[ct].append(secs[d])
    for r in jobs.approx_lesson_duration_quantiles(spark, sf01).collect():
        values = sorted(by_type[r.class_type])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= got <= hi


def test_heavy_hitters_cover_every_frequent_key(spark, sf01):
    _, rows = duckdb_rows(
        sf01,
        "select lower(trim(regexp_replace(product_name, '\\s+', ' ', 'g'))), count(*) "
        "from ingredient_orders group by 1",
    )
    total = sum(n for _, n in rows)
    got = {r.product_key: r.estimated_rows for r in jobs.heavy_hitter_products(spark, sf01).collect()}
    for key, n in rows:
        if n >= 0.01 * total:
            assert abs(got[key] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert key not in got
    assert Counter(got) is not None
