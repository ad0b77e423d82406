"""Models: held-out quality on the tables and on made-up data with a signal."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from kitchen_ledger import jobs
from kitchen_ledger.plans import models
from kitchen_ledger.schema import SCHEMAS


def _rmse(pairs):
    return (sum((a - b) ** 2 for a, b in pairs) / len(pairs)) ** 0.5


def _auc(scored):
    pos = [p for p, y in scored if y]
    neg = [p for p, y in scored if not y]
    ranked = sorted((p, y) for p, y in scored)
    rank_sum = sum(i + 1 for i, (_, y) in enumerate(ranked) if y)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_fill_model_is_no_worse_than_the_mean_on_the_tables(spark, sf01):
    rows = jobs.predict_course_fill(spark, sf01).collect()
    train = [r.number_of_members for r in rows if not r.held_out]
    test = [r for r in rows if r.held_out]
    mean = sum(train) / len(train)
    model = _rmse([(r.predicted_members, r.number_of_members) for r in test])
    baseline = _rmse([(mean, r.number_of_members) for r in test])
    assert len(rows) > 0 and model <= 1.05 * baseline


def test_fill_model_learns_a_capacity_signal(spark):
    # Made-up courses whose member count follows studio capacity.
    rng = random.Random(3)
    studios = [(p, 0.0, 0.0, rng.randint(5, 200), Decimal("10.00"), dt.date(2024, 1, 1), "Свободна") for p in range(1, 201)]
    courses = []
    for c in range(1, 3001):
        place = rng.randint(1, 200)
        members = studios[place - 1][3] // 2 + rng.randint(-2, 2)
        courses.append((c, rng.randint(1, 5), place, dt.date(2023, rng.randint(1, 12), 1), 1, Decimal("100.00"), members))
    ds = {
        "studios": spark.createDataFrame(studios, SCHEMAS["studios"]),
        "courses": spark.createDataFrame(courses, SCHEMAS["courses"]),
    }
    rows = models.predict_course_fill(ds).collect()
    test = [r for r in rows if r.held_out]
    mean = sum(r.number_of_members for r in rows if not r.held_out) / (len(rows) - len(test))
    assert _rmse([(r.predicted_members, r.number_of_members) for r in test]) < 0.2 * _rmse(
        [(mean, r.number_of_members) for r in test]
    )


def test_completion_model_learns_learner_history(spark):
    # Made-up enrolments: even-numbered learners finish every course, odd ones none.
    rng = random.Random(5)
    courses = [(c, rng.randint(1, 4), None, dt.date(2023, 1, 1), 1, Decimal("50.00"), 10) for c in range(1, 101)]
    enrol, certs = [], []
    reg = 0
    for client in range(1, 601):
        for course in rng.sample(range(1, 101), 4):
            reg += 1
            enrol.append((reg, course, client))
            if client % 2 == 0:
                certs.append((reg, client, course, dt.date(2023, 6, 1)))
    ds = {
        "courses": spark.createDataFrame(courses, SCHEMAS["courses"]),
        "enrolments": spark.createDataFrame(enrol, SCHEMAS["enrolments"]),
        "certificates": spark.createDataFrame(certs, SCHEMAS["certificates"]),
    }
    rows = models.certificate_completion_model(ds).collect()
    assert len(rows) == len(enrol)
    assert _auc([(r.probability, r.completed) for r in rows if r.held_out]) > 0.95


def test_completion_model_scores_every_enrolment(spark, sf001):
    rows = jobs.certificate_completion_model(spark, sf001).collect()
    from tests.oracle import duckdb_rows

    assert len(rows) == duckdb_rows(sf001, "select count(*) from enrolments")[1][0][0]
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
