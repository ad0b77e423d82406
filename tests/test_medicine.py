"""First-aid kits and intolerances against a plain loop over all people and medicines."""

from __future__ import annotations

import random
from collections import defaultdict

from kitchen_ledger.plans import medicine


def test_conflicts_equal_a_plain_loop(spark):
    rng = random.Random(8)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    # medicine numbers from below zero to beyond one group of 64, on its edges too
    medicines = [-65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 1000]
    courses, learners, instructors = range(20), range(60), range(15)
    kits = [(rng.randrange(22), rng.choice(medicines)) for _ in range(120)] + [(3, None), (None, 1)]
    refused = {key: [(rng.randrange(70), rng.choice(medicines)) for _ in range(150)] + [(5, None)] for key in ("client", "personnel")}
    enrolled = [(rng.randrange(22), rng.randrange(70)) for _ in range(400)] + [(1, None), (None, 1)] + [(2, 2)] * 5
    taught = [(rng.randrange(22), rng.randrange(20)) for _ in range(100)] + [(2, 2)] * 5
    ds = {
        "courses": table([(c,) for c in courses], "course_id long"),
        "learners": table([(c,) for c in learners], "client_id long"),
        "instructors": table([(c,) for c in instructors], "personnel_id long"),
        "enrolments": table(enrolled, "course_id long, client_id long"),
        "lessons": table(taught, "course_id long, personnel_id long"),
    }
    got = medicine.course_medicine_conflicts(
        ds, table(kits, "course_id long, medicine_id long"),
        table(refused["client"], "client_id long, medicine_id long"), table(refused["personnel"], "personnel_id long, medicine_id long"),
    ).collect()
    want = defaultdict(lambda: [0, 0])
    for k, (people, known, key) in enumerate([(enrolled, learners, "client"), (taught, instructors, "personnel")]):
        for course, person in set(people):
            for m in medicines:
                if course in courses and person in known and (course, m) in kits and (person, m) in refused[key]:
                    want[course, m][k] += 1
    assert len(got) == len(want) and {(r.course_id, r.medicine_id): [r.learners, r.instructors] for r in got} == want
